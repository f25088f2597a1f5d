"""Hand-built cases for the contract rules, labels and splits, NULLs and blanks included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bureaucraft.functions import month_diff, parse_whole, percent_text
from bureaucraft.plans import rules
from bureaucraft.plans.labels import default_labels, time_split, useful_hit_flags, customer_target


def test_repayment_category(spark):
    rows = [("Active", ""), ("Closed", None), ("Active", "Foreclosure"), ("Closed", "Foreclosure"),
            ("Closed", "Past Due"), ("Refused", None), ("Closed in advance", None), ("Active", "Repossessed"),
            ("Active", "Pre-Activated"), ("Closed in advance", "Foreclosure"), ("Active", "past due")]
    df = spark.createDataFrame(rows, "ContractPhaseDesc string, ContractStatusDesc string")
    got = [r[0] for r in df.select(rules.repayment_category()).collect()]
    assert got == ["Neutral", "Good", "Good", "Unknown", "Bad", "Unknown", "Good", "Neutral", "Good", "Good",
                   "Unknown"]


def test_business_type(spark):
    rows = [("Term Loan", None, None), ("Loan Line", None, None), ("Term Loan", "Small and Medium Enterprise Loans (Small Scale Enterprise)", "Installments"),
            ("Vehicle Loan", "Small and Medium Enterprise Loans (Small Scale Enterprise)", "Installments"),
            ("Business Loan", None, "CreditCards"), ("Business Loan", None, None),
            ("Omnibus Line", "Loans to Private Corporation (Financial)", None),
            ("Money Market", "Loans to Individual for other purposes", None),
            ("Business Loan", "Loans to Individual for other purposes", None),
            ("Money Market", None, None), ("term loan", None, None)]
    df = spark.createDataFrame(rows, "ContractTypeDesc string, CreditPurposeDesc string, ContractHistoryType string")
    got = [r[0] for r in df.select(rules.business_type()).collect()]
    assert got == ["B2C", "Unknown", "B2B", "B2C", "B2C", "B2B", "B2B", "B2C", "B2B", "Unknown", "Unknown"]


def test_loan_segment(spark):
    rows = [("Time Loan",), ("Term Loan",), ("Credit Card - Shared Limit",), ("Real estate leasing",), (None,),
            ("Salary loan ",), ("Personal Loan",)]
    df = spark.createDataFrame(rows, "ContractTypeDesc string")
    got = [r[0] for r in df.select(rules.loan_segment()).collect()]
    assert got == ["Time Loans", "Short and Term Loans", "Credit Cards", "Real Estate Loans", "Other Loans",
                   "Other Loans", "Personal Loans"]


def test_default_labels_counts_and_volumes(spark):
    dq = spark.createDataFrame(
        [("A", 3, 2), ("B", 1, 1), ("C", 0, 1), ("D", 3, None), ("E", 2, 1), ("E", 2, 1), ("F", None, 1),
         ("G", 2, 2)],
        "loanAccountNumber string, obs_min_inst_def30 long, min_inst_def30 long")
    loans = spark.createDataFrame(
        [("A", Decimal("100.00")), ("A", Decimal("150.00")), ("B", Decimal("10.00")), ("C", Decimal("5.00")),
         ("D", Decimal("7.00")), ("E", Decimal("20.00")), ("F", Decimal("1.00")), (None, Decimal("9.00"))],
        "loanAccountNumber string, disbursedloanamount decimal(18,2)")
    got = {r["loanAccountNumber"]: r for r in default_labels(dq, loans).collect()}
    a = got["A"]
    assert (a.obsFPD30, a.defFPD30, a.obsFSPD30, a.defFSPD30, a.obsFSTPD30, a.defFSTPD30) == (1, 0, 1, 1, 1, 1)
    assert a.obs_fpd30_vol == Decimal("150.00") and a.def_fpd30_vol == Decimal("0.00")
    b = got["B"]
    assert (b.obsFPD30, b.defFPD30, b.obsFSPD30, b.defFSPD30, b.obsFSTPD30, b.defFSTPD30) == (1, 1, 0, 0, 0, 0)
    c = got["C"]
    assert (c.obsFPD30, c.defFPD30, c.obsFSPD30, c.defFSPD30) == (0, 1, 0, 0)
    d = got["D"]
    assert (d.obsFPD30, d.defFPD30, d.obsFSTPD30, d.defFSTPD30) == (1, 0, 1, 0)
    e = got["E"]  # repeated rows count twice
    assert (e.obsFSPD30, e.defFSPD30, e.defFSPD30_vol) == (2, 2, Decimal("40.00"))
    f = got["F"]  # NULL observation never observes
    assert (f.obsFPD30, f.defFPD30, f.def_fpd30_vol) == (0, 1, Decimal("1.00"))
    g = got["G"]  # loan without amount: qualifying volume is NULL, non-qualifying 0
    assert g.obsFSPD30_vol is None and g.obsFSTPD30_vol == Decimal("0.00")


def test_time_split_boundaries(spark):
    days = [dt.datetime(2024, 3, 31, 23, 59), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 30, 23, 59),
            dt.datetime(2024, 5, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = [r[0] for r in df.select(time_split(F.to_date("t"))).collect()]
    assert got == ["Train_Validation", "Test", "Test", "Other", "Other"]


def test_useful_hit(spark):
    loans = spark.createDataFrame(
        [("a1", "c1", dt.datetime(2024, 1, 10, 9)), ("a2", "c2", dt.datetime(2024, 1, 10, 9)),
         ("a3", "c3", dt.datetime(2024, 1, 10, 9)), ("a4", "c4", None), ("a5", None, dt.datetime(2024, 1, 10))],
        "digitalLoanAccountId string, crifApplicationId string, termsAndConditionsSubmitDateTime timestamp_ntz")
    granted = spark.createDataFrame(
        [("a1", "c1", "2024-01-09"), ("a1", "c1", "2024-01-09"), ("a2", "c2", "2024-01-10"), ("a3", "c3", None),
         ("a3", "c3", ""), ("a3", "c3", "2024-13-01"), ("a4", "c4", "2020-01-01"), ("a5", None, "2020-01-01")],
        "digitalLoanAccountId string, crifApplicationId string, ContractStartDate string")
    got = {(r[0], r[1]): r[2] for r in useful_hit_flags(loans, granted).collect()}
    assert got == {("a1", "c1"): 1, ("a2", "c2"): 0, ("a3", "c3"): 0, ("a4", "c4"): 0}


def test_customer_target_drops_loans_listed_twice(spark):
    rows = [(1, "L1", "Quick", 1, 1, 0, 0), (1, "L2", "quick", 1, 0, 0, 0),
            (2, "L3", "Quick", 1, 0, 0, 0), (2, "L3", "Quick", 1, 0, 0, 0),
            (3, "L4", "Quick", 0, 0, 0, 0), (4, "L5", "SIL-Instore", 1, 1, 0, 0)]
    df = spark.createDataFrame(
        [(c, l, t, 1, dt.datetime(2023, 5, 1), o, d1, d2, d3) for c, l, t, o, d1, d2, d3 in rows],
        "customerId long, loanAccountNumber string, new_loan_type string, flagDisbursement long, "
        "disbursementDateTime timestamp_ntz, obsTPD30 long, defFPD30 long, defSPD30 long, defTPD30 long")
    got = sorted(tuple(r) for r in customer_target(df).collect())
    assert got == [(1, "Quick", 1, 1), (1, "quick", 1, 0)]


def test_month_diff_and_parsing(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 1), dt.date(2024, 1, 31), "10"), (dt.date(2024, 1, 31), dt.date(2024, 1, 1), "9"),
         (dt.date(2024, 1, 15), dt.date(2024, 2, 1), ""), (dt.date(2024, 1, 15), None, "12.5")],
        "e date, s date, t string")
    got = [tuple(r) for r in df.select(month_diff("e", "s"), parse_whole("t")).collect()]
    assert got == [(1, 10), (0, 9), (-1, None), (None, 13)]
    # Parsed numbers order numerically, not as text.
    assert df.select(F.max(parse_whole("t"))).first()[0] == 13


def test_percent_text(spark):
    df = spark.createDataFrame([(0.09871,), (0.125,), (None,)], "r double")
    assert [r[0] for r in df.select(percent_text("r")).collect()] == ["9.87%", "12.50%", None]
