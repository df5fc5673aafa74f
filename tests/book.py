"""A small hand-worked policy book for the tests (made-up people and contracts).

Each policy covers one edge case:

* P1 - starts mid-month; two payments and two claims in one month; an
  unpaid claim; born 31 December, so the calendar age is one above the
  completed years
* P2 - same segment as P1; a claim in a month without premium; past expiry
  but still active
* P3 - cancelled, so its money is out of scope; a period ends on a leap day
* P4 - cancelled, then reinstated
* P5 - its insured is missing
* P6 - no coverage; a zero premium
* P7 - no status history
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from policyframe.sources.book import table_path
from policyframe.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2025, 1, 1)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows() -> dict[str, list[tuple]]:
    return {
        "products": [("PRD01", "Term Cover", "Y"), ("PRD02", "Dental Cover", "N")],
        "insureds": [
            ("I1", "Insured One", "F", d("1995-12-31"), "North"),
            ("I2", "Insured Two", "F", d("1986-01-01"), "North"),
            ("I3", "Insured Three", "M", d("1965-06-15"), "South"),
            ("I4", "Insured Four", "Other", d("2006-03-01"), "East"),
        ],
        "policies": [
            ("P1", "I1", "PRD01", "active", d("2024-01-15"), d("2025-01-14"), ts("2024-01-15")),
            ("P2", "I2", "PRD01", "active", d("2024-01-01"), d("2024-12-31"), ts("2024-01-01")),
            ("P3", "I3", "PRD02", "active", d("2024-01-01"), d("2024-12-31"), ts("2024-01-01")),
            ("P4", "I3", "PRD02", "active", d("2024-01-01"), d("2024-12-31"), ts("2024-01-01")),
            ("P5", "I9", "PRD02", "active", d("2024-02-01"), d("2025-01-31"), ts("2024-02-01")),
            ("P6", "I4", "PRD01", "active", d("2024-02-01"), d("2025-01-31"), ts("2024-02-01")),
            ("P7", "I4", "PRD01", "active", d("2024-02-01"), d("2025-01-31"), ts("2024-02-01")),
        ],
        "policy_status_history": [
            ("P1", "active", d("2024-01-15"), None, ts("2024-01-15")),
            ("P2", "active", d("2024-01-01"), None, ts("2024-01-01")),
            ("P3", "active", d("2024-01-01"), None, ts("2024-01-01")),
            ("P3", "cancelled", d("2024-03-01"), None, ts("2024-03-01")),
            ("P4", "active", d("2024-01-01"), None, ts("2024-01-01")),
            ("P4", "cancelled", d("2024-02-01"), None, ts("2024-02-01")),
            ("P4", "active", d("2024-03-01"), None, ts("2024-03-01 09:30:00")),
            ("P5", "active", d("2024-02-01"), None, ts("2024-02-01")),
            ("P6", "active", d("2024-02-01"), None, ts("2024-02-01")),
        ],
        "coverages": [
            ("P1", "COV01", "COV01", 10000, 0),
            ("P1", "COV02", "COV02", 20000, 50),
            ("P2", "COV01", "COV01", 10000, 0),
            ("P3", "COV01", "COV01", 30000, 100),
            ("P4", "COV01", "COV01", 40000, 100),
            ("P5", "COV01", "COV01", 10000, 0),
        ],
        "premiums": [
            ("PMT1", "P1", 100, d("2024-01-20"), "card", 2024),
            ("PMT2", "P1", 50, d("2024-02-05"), "card", 2024),
            ("PMT3", "P1", 50, d("2024-02-20"), "card", 2024),
            ("PMT4", "P2", 300, d("2024-02-10"), "bank", 2024),
            ("PMT5", "P3", 500, d("2024-01-10"), "bank", 2024),
            ("PMT6", "P4", 80, d("2024-01-10"), "card", 2024),
            ("PMT7", "P4", 80, d("2024-03-10"), "card", 2024),
            ("PMT8", "P5", 50, d("2024-02-10"), "bank", 2024),
            ("PMT9", "P6", 0, d("2024-02-10"), "card", 2024),
            ("PMT10", "P7", 70, d("2024-02-10"), "card", 2024),
        ],
        "claims": [
            ("CLM1", "P1", 150.0, d("2024-02-07"), "general", "paid"),
            ("CLM2", "P1", 50.0, d("2024-02-08"), "general", "open"),
            ("CLM3", "P2", 100.0, d("2024-02-15"), "general", "paid"),
            ("CLM4", "P2", 999.0, d("2024-04-02"), "general", "paid"),
            ("CLM5", "P3", 700.0, d("2024-01-12"), "general", "paid"),
            ("CLM6", "P4", 40.0, d("2024-02-12"), "general", "paid"),
            ("CLM7", "P6", 25.0, d("2024-02-14"), "general", "paid"),
        ],
    }


def write_book(spark: SparkSession, folder: str, tables: dict[str, list[tuple]] | None = None) -> str:
    """Write a book (the hand-worked one by default) as Parquet tables into ``folder``."""
    tables = tables if tables is not None else rows()
    for name, data in tables.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
