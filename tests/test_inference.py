"""A user's model in batches: shared prompts, failures and replies that do not fit."""

from spendlens.operators.inference import batch_predict


def model():
    # A stand-in for a user's model, made up for the test.
    def answer(prompts):
        assert len(set(prompts)) == len(prompts)
        if any("poison" in p for p in prompts):
            raise RuntimeError("cannot answer")
        found = ['{"category": "Travel & Lodging", "unspsc_code": 90121500}' if "hotel" in p else None for p in prompts]
        return found[:-1] if any("short" in p for p in prompts) else found

    return answer


def test_one_bad_prompt_gives_one_error_row(spark):
    inputs = ["hotel", "hotel", "poison", "short", None, *[f"hotel {i}" for i in range(60)]]
    examples = spark.createDataFrame(list(enumerate(inputs)), "example_id long, input string").coalesce(1)
    got = {r.example_id: r for r in batch_predict(examples, model, batch_size=16).collect()}
    assert sorted(got) == list(range(len(inputs)))
    for i, text in enumerate(inputs):
        fine = text is not None and "hotel" in text
        assert (got[i].error is None) == fine and got[i].parse_error != fine
        assert got[i].unspsc_code == ("90121500" if fine else "99999900")
    assert got[2].error == "RuntimeError: cannot answer" and got[3].error.startswith("ValueError: 0 replies")
