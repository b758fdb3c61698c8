"""Filter-context rules of the measure engine against a brute-force evaluation."""

import random

import pytest

from loanstar.operators.measures import evaluate

from builders import fact_row, make_star

GRADES = ["A1", "B2", "C3"]
STATUSES = ["Current", "Default", "Charged Off"]
OWNERS = ["Own", "Mortgage", "Rent"]
TERMS = ["36 months", "60 months"]
DATES = [20240101, 20240401, 20241001]  # 2024Q1, 2024Q2, 2024Q4 (Q3 missing)


@pytest.fixture(scope="module")
def book(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1, 121):
        rows.append(
            fact_row(
                i,
                sub_grade=rng.choice(GRADES),
                status=rng.choice(STATUSES),
                ownership=rng.choice(OWNERS),
                term_label=rng.choice(TERMS),
                date_key=rng.choice(DATES),
                total_pymnt=rng.randint(1, 500),
                total_rec_int=rng.randint(0, 90),
                int_rate=rng.randint(5, 25),
            )
        )
    detail = make_star(spark, rows).detail()
    return detail, [r.asDict() for r in detail.collect()]


def keep(rows, slicers):
    return [r for r in rows if all(r[c] in v for c, v in slicers.items())]


def cells_of(rows, by):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[c] for c in by), []).append(r)
    return out


CASES = [
    ((), {}),
    (("grade",), {}),
    (("grade",), {"term_label": ["36 months"]}),
    (("grade",), {"grade": ["A", "B"]}),
    (("loan_status",), {"grade": ["C"]}),
    (("home_ownership",), {"home_ownership": ["Rent"]}),
    (("grade", "is_risk"), {}),
    ((), {"is_risk": [0]}),
    (("issue_quarter",), {"grade": ["A"]}),
    (("issue_quarter", "grade"), {}),
]


@pytest.mark.parametrize("by,slicers", CASES)
def test_contexts_match_brute_force(book, by, slicers):
    detail, rows = book
    names = [
        "total_loans", "at_risk_loans", "avg_rate_at_risk", "homeowner_share", "borrower_share", "status_share",
        "interest_share", "payments_qoq_change",
    ]
    got = {tuple(r[c] for c in by): r for r in evaluate(detail, names, by, slicers).collect()}
    visible = keep(rows, slicers)
    quarters = sorted({r["issue_quarter"] for r in rows})
    expected_cells = cells_of(visible, by)
    assert set(got) == set(expected_cells)
    for key, cell in expected_cells.items():
        row = got[key]
        fixed = dict(zip(by, key))
        # CALCULATE(is_risk = 1): replaces any slicer or grouping on is_risk
        ctx = keep(rows, {c: v for c, v in slicers.items() if c != "is_risk"})
        ctx = [r for r in ctx if all(r[c] == v for c, v in fixed.items() if c != "is_risk")]
        risky = [r for r in ctx if r["is_risk"] == 1]
        assert row["total_loans"] == len(cell)
        assert row["at_risk_loans"] == len(risky)
        rates = [float(r["int_rate"]) for r in risky]
        assert row["avg_rate_at_risk"] == (pytest.approx(sum(rates) / len(rates)) if rates else None)
        # homeowners replace the ownership slicer and grouping
        ho = keep(rows, {c: v for c, v in slicers.items() if c != "home_ownership"})
        ho = [r for r in ho if all(r[c] == v for c, v in fixed.items() if c != "home_ownership")]
        owners = sum(1 for r in ho if r["home_ownership"] in ("Own", "Mortgage"))
        assert row["homeowner_share"] == pytest.approx(owners / len(cell))
        # share of the whole portfolio: no filter at all
        assert row["borrower_share"] == pytest.approx(len(cell) / len(rows))
        # share among visible loans with the status grouping removed
        sel = [r for r in visible if all(r[c] == v for c, v in fixed.items() if c != "loan_status")]
        assert row["status_share"] == pytest.approx(len(cell) / len(sel))
        # interest share against all grades (grade slicer and grouping removed)
        allg = keep(rows, {c: v for c, v in slicers.items() if c != "grade"})
        allg = [r for r in allg if all(r[c] == v for c, v in fixed.items() if c != "grade")]
        total_int = sum(float(r["total_rec_int"]) for r in allg)
        cell_int = sum(float(r["total_rec_int"]) for r in cell)
        assert row["interest_share"] == pytest.approx(cell_int / total_int if total_int else 0.0)
        # payments change: current quarter keeps only the quarter filter, the prior quarter keeps the others
        q = fixed.get("issue_quarter", max(r["issue_quarter"] for r in cell))
        cur_rows = keep(rows, {c: v for c, v in slicers.items() if c == "issue_quarter"})
        if "issue_quarter" in fixed:
            cur_rows = [r for r in cur_rows if r["issue_quarter"] == q]
        current = sum(float(r["total_pymnt"]) for r in cur_rows)
        i = quarters.index(q)
        prior = 0.0
        if i > 0:
            prev = keep(rows, {c: v for c, v in slicers.items() if c != "issue_quarter"})
            prev = [r for r in prev if r["issue_quarter"] == quarters[i - 1]]
            prev = [r for r in prev if all(r[c] == v for c, v in fixed.items() if c != "issue_quarter")]
            prior = sum(float(r["total_pymnt"]) for r in prev)
        assert row["payments_qoq_change"] == pytest.approx(current - prior)


def test_selected_values_and_titles(book):
    detail, rows = book
    (one,) = evaluate(detail, ["risk_title", "grade_card"], slicers={"grade": ["B"]}).collect()
    assert one["risk_title"] == "Risk Analysis — B" and one["grade_card"].endswith("  (B grade)")
    (many,) = evaluate(detail, ["risk_title", "repayment_title"]).collect()
    assert many["risk_title"] == "Risk Analysis — All Grades" and many["repayment_title"] == "Repayment & Financial — All Terms"


def test_unknown_measure_is_an_error(book):
    with pytest.raises(KeyError):
        evaluate(book[0], ["no_such_measure"])


@pytest.mark.parametrize("slicers", [{}, {"home_ownership": ["Rent"]}, {"grade": ["A", "C"]}])
def test_page_visuals_equal_single_evaluations(book, slicers):
    from loanstar.operators.measures import evaluate_visuals

    detail, _ = book
    visuals = {
        "cards": (["total_loans", "at_risk_rate", "avg_interest_rate", "homeowner_share", "risk_title"], []),
        "by_grade": (["at_risk_rate_by_grade", "avg_rate_current"], ["grade"]),
        "by_status": (["total_loans"], ["loan_status"]),
        "by_owner": (["total_loans", "homeowner_share"], ["home_ownership"]),
        "qoq": (["payments_qoq_change"], ["issue_quarter"]),
    }
    together = evaluate_visuals(detail, visuals, slicers)
    assert list(together) == list(visuals)
    for name, (names, by) in visuals.items():
        alone = evaluate(detail, names, by, slicers)
        assert together[name].columns == alone.columns
        key = lambda r: tuple(str(v) for v in r)
        assert sorted(together[name].collect(), key=key) == sorted(alone.collect(), key=key)
