"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with a check of the digits find the base spans.  Wider patterns
propose further candidates, which may overlap, and boosted trees score these by
their format and the words before them.  The trees learn from the documents
themselves: candidates that hold a base span are the examples, and those that
can't be of their kind, or don't look like it, the counterexamples.  What looks
like an example but has no base span teaches nothing, since it may be what the
base patterns miss, however common.  For each kind, the threshold is the lowest score at which
held-out candidates reach the wanted precision.

Everything runs as DataFrame functions; the trees become a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import saved

KINDS = ["email", "ip", "card", "phone"]

#: Patterns of the base spans. Possessive repeats keep them linear in the text. Shorter
#: runs of digits than a card number has are not even matched, as texts have many.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns of the candidates.
WIDE = {
    "email": r"(?<![^\s,;:<>()\[\]])[^\s@,;:<>()\[\]]++@[^\s@,;:<>()\[\]]++",
    "ip": r"(?<![0-9])[0-9]++(?:[.,:_-][0-9]++){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20./_-]{0,2}[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[0-9][\x20()./0-9-]{7,20}[0-9](?![0-9])",
}
#: Words that announce a kind, looked for in the characters before a candidate.
CONTEXT = {
    "email": r"mail|contact|write|@|correo|schreib|courriel",
    "ip": r"\bip\b|host|server|addr|login|network",
    "card": r"card|visa|credit|payment|tarjeta|karte|carte",
    "phone": r"tel|phone|call|fax|mobile|handy|llam|appel",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


#: Spans that are looked at together. A text may have any number of spans; arrays
#: grow, and are compared, block by block, so that the time doesn't grow with its square.
BLOCK = 64

SPAN = "array<struct<kind:int,start:int,end:int,text:string,before:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items, at least one."""

    def cut(items: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    return once(items, cut)


def span_blocks(spans: Column) -> Column:
    """Blocks of spans, each with the first start and the last end in it."""
    return F.transform(blocks(spans), lambda b: F.struct(
        F.array_min(F.transform(b, lambda s: s["start"])).alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")
    ))


def beside(spans: Column, others: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of every block of ``spans`` and those ``others`` that may overlap some of it."""

    def of_block(b: Column, others: Column) -> Column:
        near = F.flatten(F.transform(F.filter(others, lambda o: overlaps(b, o)), lambda o: o["spans"]))
        return once(near, lambda near: use(b["spans"], near))

    return once(span_blocks(others), lambda others: F.flatten(F.transform(span_blocks(spans), lambda b: of_block(b, others))))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern passes the check of its digits."""
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:[^0-9]{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """The pattern's leftmost matches that pass ``keep``, with their place in
    code points and the 24 characters before each."""
    none = F.array().cast(SPAN)

    def add(done: Column, part: Column) -> Column:
        match = part["match"]
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(match)
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
            match.alias("text"), F.right(part["gap"], F.lit(24)).alias("before"),
        )
        spans = F.when(match.isNotNull() & keep(match), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    parts = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
    )

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), none.alias("spans"))
        return F.aggregate(block, start, add, lambda b: F.struct(b["at"].alias("at"), F.array_append(done["spans"], b["spans"]).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.aggregate(blocks(parts), start, add_block, lambda done: F.flatten(done["spans"]))
    holds = text.contains("@") if kind == "email" else text.rlike("[0-9]")
    return F.when(holds, spans).otherwise(none)


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def described(span: Column) -> Column:
    """The features of a candidate: its kind, format and context."""
    text = span["text"]
    kind = [span["kind"] == i for i in range(len(KINDS))]

    def by_kind(test: Callable[[str], Column]) -> Column:
        out = F.lit(False)
        for k, own in zip(KINDS, kind):
            out = F.when(own, test(k)).otherwise(out)
        return out

    features = [
        *kind,
        F.length(text),
        F.length(digits(text)),
        F.length(F.regexp_replace(text, r"[^\p{L}]", "")),
        F.length(F.regexp_replace(text, r"[\p{L}0-9]", "")),
        F.size(F.split(text, r"[^\p{L}0-9]+")),
        by_kind(lambda k: valid(k, text)),
        by_kind(lambda k: announced(span, k)),
    ]
    return F.array(*[x.cast("double") for x in features])


FEATURES = len(KINDS) + 7


def announced(span: Column, kind: str) -> Column:
    return F.lower(span["before"]).rlike(CONTEXT[kind])


def ending(text: Column) -> Column:
    """The last group of digits and the sign before it, every digit as 0."""
    return F.regexp_replace(F.regexp_extract(text, "[^0-9]?[0-9]+$", 0), "[0-9]", "0")


def well_formed(span: Column, endings: list[str]) -> Column:
    """Whether a candidate without a base span may still be of its kind.
    ``endings`` are those of the phone numbers among the examples."""
    text = span["text"]
    tests = {
        "email": text.rlike(r"\.\p{L}{2,}$"),
        "ip": valid("ip", text) & announced(span, "ip"),
        "card": valid("card", text),
        "phone": valid("phone", text) & (announced(span, "phone") | ending(text).isin(endings)),
    }
    return F.coalesce(*[F.when(span["kind"] == i, tests[k]) for i, k in enumerate(KINDS)])


def with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``base`` and ``wide``, the base spans and the candidates."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = [matches(whole, k, BASE[k], lambda m, k=k: valid(k, m)) for k in KINDS]
    wide = [matches(whole, k, WIDE[k], lambda m: F.lit(True)) for k in KINDS]
    return docs.withColumns({"base": F.concat(*base), "wide": F.concat(*wide)})


def train(docs: DataFrame, text: str = "text", precision: float = 0.98) -> tuple[Callable, list[float]] | None:
    """The score of a candidate's features, and the threshold of each kind.

    Learns from the candidates of all documents; a quarter of these, chosen by a
    hash of their text, only set the thresholds.  Candidates with the same features
    are one row with a weight, so that the trees fit on as many rows as there are
    formats.  None if the documents lack examples or counterexamples.
    """
    marked = beside(F.col("wide"), F.col("base"), lambda own, near: F.transform(own, lambda s: F.struct(
        s.alias("span"),
        F.exists(near, lambda b: (b["kind"] == s["kind"]) & overlaps(b, s)).alias("held"),
        F.exists(near, lambda b: overlaps(b, s)).alias("taken"),
    )))
    fold = (F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("fold")
    found = saved(with_candidates(docs.select(text), text).select(fold, F.explode(marked).alias("m")).select("fold", "m.*"))
    span, phone = F.col("span"), F.col("span.kind") == KINDS.index("phone")
    # phone numbers also serve as examples without their country code, which the base pattern asks for
    national = span.withField("text", F.regexp_replace(span["text"], "^[0-9]{1,3}[^0-9]+", ""))
    short = found.where(F.col("held") & phone).withColumn("span", national).where(valid("phone", span["text"]))
    endings = [r[0] for r in found.where(F.col("held") & phone).select(ending(span["text"])).distinct().collect()]
    known = found.where(F.col("held") | F.col("taken") | ~well_formed(span, endings)).unionByName(short)
    rows = known.select("fold", span["kind"].alias("kind"), F.col("held").cast("double").alias("label"), described(span).alias("f"))
    rows = rows.groupBy("fold", "kind", "label", "f").agg(F.count("*").cast("double").alias("n"))
    rows = saved(rows.select("*", *[F.col("f")[i].alias(f"f{i}") for i in range(FEATURES)]).sortWithinPartitions("f", "kind", "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(FEATURES)], outputCol="features")
    learn = rows.where("NOT fold")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, weightCol="n").fit(vectors.transform(learn))

    def branch(node, f: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(f[split.featureIndex()] <= split.threshold(), branch(node.leftChild(), f)).otherwise(branch(node.rightChild(), f))

    roots = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def score(f: Column) -> Column:
        return 1 / (1 + F.exp(-2 * sum((w * branch(root, f) for w, root in roots), F.lit(0.0))))

    steps = rows.where("fold").groupBy("kind", F.floor(score(F.col("f")) * 100).alias("step"))
    right: list[dict[int, tuple[int, int]]] = [{} for _ in KINDS]
    for r in steps.agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).collect():
        right[r["kind"]][r["step"]] = (r["hits"], r["n"])
    thresholds = []
    for own in right:
        hits = n = 0
        best = 2.0
        for step in sorted(own, reverse=True):
            hits, n = hits + own[step][0], n + own[step][1]
            if hits >= precision * n:
                best = step / 100
        thresholds.append(best)
    return score, thresholds


def find_spans(docs: DataFrame, model: tuple[Callable, list[float]] | None, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (kind, start, end), the
    kind as its place in KINDS, start and end in code points, end exclusive.

    ``spans`` holds all base spans and every candidate that touches none of
    them, scores at least its kind's threshold, and touches no candidate with a
    higher score.  A null or empty text has none.
    """
    plain = "array<struct<kind:int,start:int,end:int>>"
    out = with_candidates(docs, text)
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    if model is None:
        return out.withColumn("base", base).withColumn("spans", F.col("base")).drop("wide")
    score, thresholds = model
    free = beside(F.col("wide"), F.col("base"), lambda own, near: F.filter(own, lambda s: ~F.exists(near, lambda b: overlaps(b, s))))
    out = out.withColumn("wide", F.when(F.size("wide") > 0, free))
    rated = F.transform("wide", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")], described(s).alias("f")))
    out = out.withColumn("wide", F.when(F.size("wide") > 0, rated))
    scored = F.transform("wide", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")], score(s["f"]).alias("score")))
    sure = F.filter(scored, lambda s: s["score"] >= F.element_at(F.lit(thresholds), s["kind"] + 1))
    out = out.withColumn("wide", F.when(F.size("wide") > 0, sure))
    first = lambda s, o: (o["score"] > s["score"]) | ((o["score"] == s["score"]) & (o["kind"] < s["kind"]))
    best = lambda own, near: F.filter(own, lambda s: ~F.exists(near, lambda o: overlaps(s, o) & first(s, o)))
    extra = F.transform(beside(F.col("wide"), F.col("wide"), best), lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")]))
    extra = F.when(F.size("wide") > 0, extra)
    out = out.withColumn("base", base)
    return out.withColumn("spans", F.array_sort(F.concat("base", F.coalesce(extra, F.array().cast(plain))))).drop("wide")


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; spans that
    touch each other become one, named after the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = F.col(text)

    def add_block(done: Column, block: Column) -> Column:
        first = done["at"]

        def add(part: Column, done: Column, s: Column) -> Column:
            gap = F.substring(part, done["at"] - first + 1, s["start"] - done["at"])
            out = F.concat(done["out"], gap, F.lit("["), F.upper(F.lit(KINDS)[s["kind"]]), F.lit("]"))
            return F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.when(s["start"] < done["at"], done["out"]).otherwise(out).alias("out"),
            )

        start = F.struct(first.alias("at"), F.lit("").alias("out"))
        finish = lambda b: F.struct(b["at"].alias("at"), F.array_append(done["out"], b["out"]).alias("out"))
        return once(
            F.substring(whole, first + 1, block["end"] - first),
            lambda part: F.aggregate(block["spans"], start, lambda done, s: add(part, done, s), finish),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(whole, done["at"] + 1, F.length(whole)))
    return F.when(F.size(spans) > 0, F.aggregate(span_blocks(ordered), start, add_block, rest)).otherwise(whole)
