"""Language identification in two steps: the family, then the language.

A text is described by how often each run of one to three letters occurs in
it.  Linear support vector machines, one for each pair of families, vote for
the family; those for the pairs of languages inside that family then separate
the languages, which are often alike.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of language codes. A language not listed here is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indic": "hi bn mr gu pa ur ne",
    "turkic": "tr az kk uz ky",
    "uralic": "fi et hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

WIDTH = 1 << 13
CHUNK = 1 << 20
UNDETERMINED = "und"


def letter_runs(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of all letter runs, hashed to WIDTH places
    (a vector of length one); None if the text is null or has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    total = np.zeros(WIDTH)
    for at in range(0, len(text), CHUNK):
        c = np.frombuffer(text[at : at + CHUNK].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = (c >= 0xC0) | (c - 97 < 26)
        c = np.where(letter, c, 32)
        c = np.concatenate(([32], c[letter | np.append(True, letter[:-1])], [32])).astype(np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + c[2:]
        for i, runs in enumerate((c, two, three), 1):
            total += np.bincount((runs * np.uint32(0xC2B2AE35) + np.uint32(i)) >> 19, minlength=WIDTH)
    return np.sqrt(total / total.sum())


def packed(v: np.ndarray | None) -> bytes | None:
    """The places of a vector that aren't zero, then their values: most texts have few letter runs."""
    if v is None:
        return None
    places = np.flatnonzero(v)
    return places.astype("<u2").tobytes() + v[places].astype("<f4").tobytes()


def unpack(data: memoryview, row: np.ndarray) -> None:
    """Write a packed vector into ``row``, which is zero."""
    n = len(data) // 6
    row[np.frombuffer(data, "<u2", n)] = np.frombuffer(data, "<f4", n, 2 * n)


def machine(inner: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """How much each row counts in the linear support vector machine with squared
    hinge loss that separates rows by ``y``, 1 or -1, from their inner products.

    Newton's method on the rows that lie inside the margin."""
    inside = np.ones(len(y), bool)
    for _ in range(50):
        part, within = np.zeros(len(y)), inner[np.ix_(inside, inside)]
        within[np.diag_indices_from(within)] += 1 / cost
        part[inside] = np.linalg.solve(within, y[inside])
        now = y * (inner @ part) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return part


def train(docs: DataFrame, rows: int = 4000, rows_per_language: int = 400) -> dict:
    """A model from the documents that have a text with letters and a language.

    At most ``rows_per_language`` documents of each language and about ``rows``
    in all are used, chosen by a hash of their id; nothing else is collected.
    The model maps a name (None for the families) to its classes and machines.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    each = max(10, min(rows_per_language, rows // len(sizes)))
    # the id's hash, as a share of its range, falls below the language's share of rows to take
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(v) for lang, n in sorted(sizes.items()) for v in (lang, 1.2 * each / n)])
    vectors = F.pandas_udf(lambda s: pd.Series([packed(letter_runs(t)) for t in s]), "binary")
    sample = known.where(share < wanted[F.col("lang")]).select("lang", "doc_id", vectors("text").alias("v")).where("v IS NOT NULL")
    found = sample.limit(2 * each * len(sizes)).toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    if not len(found):
        return {}
    langs = found["lang"].to_numpy()
    chosen = np.arange(len(langs)) - np.searchsorted(langs, langs) < each
    langs, x = langs[chosen], np.zeros((chosen.sum(), WIDTH + 1), np.float32)
    x[:, -1] = 1  # the offset
    for row, at in enumerate(np.flatnonzero(chosen).tolist()):
        unpack(memoryview(found["v"][at].as_buffer()), x[row])
    del found
    families, inner = np.array([FAMILY.get(lang, lang) for lang in langs]), x @ x.T

    def machines(of: np.ndarray, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = sorted(set(of[rows]))
        weights = []
        for a, b in combinations(names, 2):
            own, part = np.flatnonzero(rows & ((of == a) | (of == b))), np.zeros(len(x), np.float32)
            part[own] = machine(inner[np.ix_(own, own)].astype(np.float64), np.where(of[own] == a, 1.0, -1.0))
            weights.append(part @ x)
        return names, np.array(weights, np.float32).reshape(-1, WIDTH + 1)

    model = {None: machines(families, np.ones(len(x), bool))}
    return model | {f: machines(langs, families == f) for f in model[None][0]}


def vote(v: np.ndarray, names: list[str], weights: np.ndarray) -> tuple[str, float]:
    """The class that wins most pairs, the sum of its margins deciding ties, and
    how sure its closest pair is, from 0.5 to 1."""
    if len(names) == 1:
        return names[0], 1.0
    margins = weights[:, :-1] @ v + weights[:, -1]
    score, least = np.zeros(len(names)), np.full(len(names), np.inf)
    for (a, b), m in zip(combinations(range(len(names)), 2), margins.tolist()):
        score[a] += np.sign(m) + 1e-3 * np.tanh(m)
        score[b] -= np.sign(m) + 1e-3 * np.tanh(m)
        least[a], least[b] = min(least[a], m), min(least[b], -m)
    best = int(np.argmax(score))
    return names[best], float(1 / (1 + np.exp(-4 * max(0.0, least[best]))))


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    Columns of these names are replaced.  A null text, one without a letter, and any text if the model has seen no
    language, is ``und`` with score 0."""

    def classify(text: str | None) -> tuple[str, float]:
        v = letter_runs(text) if model else None
        if v is None:
            return UNDETERMINED, 0.0
        v = v.astype(np.float32)
        family, sure = vote(v, *model[None])
        lang, surer = vote(v, *model[family])
        return lang, sure * surer

    guess = F.pandas_udf(lambda s: pd.DataFrame([classify(t) for t in s], columns=["lang_pred", "score"]), "lang_pred string, score double")
    guessed = docs.select(F.struct("*").alias("row"), guess("text").alias("guess"))
    return guessed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")], "guess.*")
