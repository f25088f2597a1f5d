"""Dates, products and windows that parameterise the credit jobs.

All business dates live here so that a run is reproducible: nothing reads the
wall clock.  ``as_of`` replaces "today" in rules such as "disbursed before
today" or "contract started before today".
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetConfig:
    # first disbursement day of the modelling dataset (bureau pulls agreed from then)
    start_date: str = "2023-01-10"
    # last disbursement day of the training/validation split, inclusive
    train_end: str = "2024-03-31"
    # last disbursement day of the test split, inclusive
    test_end: str = "2024-04-30"
    # the day the data were extracted; "before today" means before this day
    as_of: str = "2024-08-01"
    # products kept in the modelling dataset
    products: tuple[str, ...] = ("Quick", "SIL-Instore")
    # first disbursement day of the narrow labelled key table
    labelled_start: str = "2022-10-11"
    # enquiry window of the per-customer enquiry features, both ends inclusive
    enquiry_start: str = "2023-01-01"
    enquiry_end: str = "2023-10-31"
    # first disbursement day of the Quick customer target
    target_start: str = "2023-01-01"
    # split labels, in report order
    split_names: tuple[str, str, str] = field(default=("Train_Validation", "Test", "Other"))


DEFAULT_CONFIG = DatasetConfig()
