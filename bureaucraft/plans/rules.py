"""Rule-based classification of bureau contracts.

Three classifications are attached to every contract row:

* repayment category (Good, Neutral, Bad, Unknown) from phase and status,
* business type (B2C, B2B, Unknown) from contract type, credit purpose and
  history type,
* loan segment (eight named segments or Other Loans) from the contract type.

Matching is exact text (case and spaces matter).  The rule tables are plain
data so they can be replaced; conditions keep SQL three-valued logic, so a
NULL input makes a condition fail rather than match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaucraft.functions import is_blank

# Statuses that make a contract Neutral whatever its phase.
NEUTRAL_STATUSES = ("Debt Assumption", "Repossessed")

# Statuses that make a contract Bad whatever its phase.
BAD_STATUSES = (
    "Write-off (BLW)",
    "Past Due",
    "Blocked by the Bank due to Credit Reasons",
    "Under dispute / non performing",
    "Under litigation / Delinquent",
    "Blocked or Closed voluntary by the Customer",
    "Blocked or Closed due to Restructuring",
    "There are unpaid amounts, Negotiated Settlement",
    "Previous delinquency settled",
    "Write-off and Credit transferred to third party / Collection",
    "Write-off and Fully Settled",
    "Blocked by the Bank due to card lost/stolen",
    "Blocked by the Bank due to fraud",
    "Dispute / Litigation contested",
)

# Contract types that are consumer (B2C) credit.
CONSUMER_TYPES = (
    "Salary loan", "Personal Loan", "Unsecured loan", "Vehicle Loan", "Mortgage/Real Estate",
    "Time Loan", "Short Term Loan", "Benefit Loan", "Home equity loan", "Agricultural Loan",
    "Student Loan", "Vehicle leasing", "Credit Card", "Credit Card - Shared Limit",
    "Credit Card - MultiCurrency", "Revolving Credit", "Trust Loan", "Credit Line",
)

# Contract types that are business (B2B) credit.
BUSINESS_TYPES = ("Business Loan", "Real estate leasing", "Equipment leasing")

SMALL_BUSINESS_PREFIX = "Small and Medium Enterprise Loans"

# Credit purposes that mark consumer (B2C) credit, whatever the contract type.
CONSUMER_PURPOSES = (
    "Agrarian Reform",
    "Development Loan Incentives - Socialized Low Cost Housing (Loans to individuals for housing purposes )",
)

# Credit-purpose prefixes that mark business (B2B) credit.
BUSINESS_PURPOSE_PREFIXES = (
    "Development Loan Incentives - Cooperatives",
    "Development Loan Incentives - Educational",
    "Loan to Government",
    "Loans to Private Corporation",
    SMALL_BUSINESS_PREFIX,
)

# Contract type -> loan segment; any other type (NULL included) is 'Other Loans'.
LOAN_SEGMENTS = (
    ("Time Loan", "Time Loans"),
    ("Short Term Loan", "Short and Term Loans"),
    ("Term Loan", "Short and Term Loans"),
    ("Home equity loan", "Home Equity Loans"),
    ("Credit Card", "Credit Cards"),
    ("Credit Card - MultiCurrency", "Credit Cards"),
    ("Credit Card - Shared Limit", "Credit Cards"),
    ("Loan Line", "Credit Lines"),
    ("Credit Line", "Credit Lines"),
    ("Mortgage/Real Estate", "Real Estate Loans"),
    ("Real estate leasing", "Real Estate Loans"),
    ("Trust Loan", "Trust Loans"),
    ("Personal Loan", "Personal Loans"),
)
OTHER_SEGMENT = "Other Loans"


def repayment_category(phase: str | Column = "ContractPhaseDesc",
                       status: str | Column = "ContractStatusDesc") -> Column:
    """Good / Neutral / Bad / Unknown; the first matching rule wins."""
    p = F.col(phase) if isinstance(phase, str) else phase
    s = F.col(status) if isinstance(status, str) else status
    blank = is_blank(s)
    return (
        F.when((p == "Active") & blank, "Neutral")
        .when((p == "Active") & s.isin("Pre-Activated", "Foreclosure"), "Good")
        .when((p == "Closed") & blank, "Good")
        .when((p == "Closed in advance") & (blank | (s == "Foreclosure")), "Good")
        .when(s.isin(*NEUTRAL_STATUSES), "Neutral")
        .when(s.isin(*BAD_STATUSES), "Bad")
        .otherwise("Unknown")
    )


def business_type(ctype: str | Column = "ContractTypeDesc", purpose: str | Column = "CreditPurposeDesc",
                  history: str | Column = "ContractHistoryType") -> Column:
    """B2C / B2B / Unknown.  Inputs are not coalesced: a NULL makes its condition fail."""
    t = F.col(ctype) if isinstance(ctype, str) else ctype
    u = F.col(purpose) if isinstance(purpose, str) else purpose
    h = F.col(history) if isinstance(history, str) else history
    not_business_type = t != "Business Loan"
    consumer = (
        t.isin(*CONSUMER_TYPES)
        | (t.isin("Term Loan", "Loan Line") & ~u.startswith(SMALL_BUSINESS_PREFIX))
        | (not_business_type & (u.startswith("Loans to Individual")
                                | u.isin("Microfinance Loans", "Other Agricultural Credit")))
        | ((t == "Term Loan") & u.isNull() & ((h == "Installments") | h.isNull()))
        | u.isin(*CONSUMER_PURPOSES)
        | (h == "CreditCards")
    )
    business = t.isin(*BUSINESS_TYPES)
    for prefix in BUSINESS_PURPOSE_PREFIXES:
        business = business | u.startswith(prefix)
    return F.when(consumer, "B2C").when(business, "B2B").otherwise("Unknown")


def loan_segment(ctype: str | Column = "ContractTypeDesc") -> Column:
    t = F.col(ctype) if isinstance(ctype, str) else ctype
    expr = None
    for value, segment in LOAN_SEGMENTS:
        expr = (F.when(t == value, segment) if expr is None else expr.when(t == value, segment))
    return expr.otherwise(OTHER_SEGMENT)


def classify_contracts(contracts: DataFrame) -> DataFrame:
    """Adds Repaymentcategory, BusinessType and loan_segment to contract rows."""
    return contracts.withColumns({
        "Repaymentcategory": repayment_category(),
        "BusinessType": business_type(),
        "loan_segment": loan_segment(),
    })
