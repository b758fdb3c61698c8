"""Label diagnosis and repair on made-up corrupt labels."""

from loanstar.operators import repair

from builders import fact_row, make_star

# made-up labels, deliberately corrupted for the test
CORRUPT = ["Low (0–10)", "Low (0-10)", "Low (0â€\"10)", "Low (0â€“10)", None]


def facts(spark):
    rows = [fact_row(i + 1, dti_band=label, income_band=inc) for i, (label, inc) in enumerate(zip(CORRUPT, ["30â€\"50K", "50-75K", "75–100K", "Over 100K", "30%"]))]
    return make_star(spark, rows).fact()


def test_repair_dashes_fixes_only_corrupt_forms(spark):
    df = facts(spark)
    fixed = [r["dti_band"] for r in repair.repair_dashes(df).orderBy("loan_id").collect()]
    assert fixed == ["Low (0–10)", "Low (0-10)", "Low (0-10)", "Low (0-10)", None]
    again = repair.repair_dashes(repair.repair_dashes(df))
    assert [r["dti_band"] for r in again.orderBy("loan_id").collect()] == fixed


def test_band_repair_gives_one_spelling_and_is_idempotent(spark):
    df = facts(spark)
    once = repair.repair_band_labels(df)
    labels = [(r["dti_band"], r["income_band"]) for r in once.orderBy("loan_id").collect()]
    assert labels == [("Low (0-10)", "30-50K"), ("Low (0-10)", "50-75K"), ("Low (0-10)", "75-100K"), ("Low (0-10)", "Over 100K"), (None, "30-50K")]
    twice = repair.repair_band_labels(once)
    assert [(r["dti_band"], r["income_band"]) for r in twice.orderBy("loan_id").collect()] == labels


def test_remap_is_exact_match_only(spark):
    out = [r["dti_band"] for r in repair.remap_labels(facts(spark), "dti_band", repair.DTI_LABEL_FIXES).orderBy("loan_id").collect()]
    assert out == ["Low (0–10)", "Low (0-10)", "Low (0-10)", "Low (0â€“10)", None]


def test_profiles(spark):
    df = facts(spark)
    assert [r["label"] for r in repair.distinct_labels(df, "dti_band").collect()][0] is None
    hexes = {r["label"]: r["label_hex"] for r in repair.label_bytes(df, "dti_band").collect()}
    assert hexes["Low (0–10)"] == "4C6F77202830E28093313029"
    assert hexes["Low (0â€\"10)"] == "4C6F77202830C3A2E282AC22313029"
    assert sum(r["loan_count"] for r in repair.label_frequencies(df, "dti_band").collect()) == 5
    assert sorted(r["loan_id"] for r in repair.find_rows(df, "income_band", "30%").collect()) == [1, 5]


def test_tag_first_match(spark):
    df = facts(spark)
    tagged = {r["loan_id"]: r["income_band"] for r in repair.tag_first_match(df, "income_band", "30%", "TEST").collect()}
    assert tagged[1] == "TEST" and tagged[5] == "30%"
    untouched = repair.tag_first_match(df, "income_band", "99%", "TEST")
    assert "TEST" not in {r["income_band"] for r in untouched.collect()}


def test_any_dash_gives_one_spelling_and_repeats_safely(spark):
    spellings = ["30â€\"50K", "30â€“50K", "30–50K", "30-50K"]
    for dash in (" - ", "–", "$1", "to"):
        df = spark.createDataFrame([(s, "Low (0-10)", None) for s in spellings], "income_band string, dti_band string, loan_size_band string")
        once = repair.repair_band_labels(df, dash)
        assert {tuple(r) for r in once.collect()} == {(f"30{dash}50K", f"Low (0{dash}10)", None)}
        assert once.collect() == repair.repair_band_labels(once, dash).collect()
