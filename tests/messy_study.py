"""Generate a test copy of the study tables with synthetic edge-case values and hot keys.

Primary keys and non-nullable columns are left unchanged.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from visitbook.sources.tables import SCHEMAS

_PRESERVED_COLUMNS = {
    "record_id",
    "event_name",
    "source_db",
    "study_id",
    "row_no",
    "seq",
    "uploaded_at",
}
_NON_NULL_COLUMNS = {"study", "source", "kind", "reviewer", "dataset", "tier"}
_HOT_KEY_COLUMNS = {
    "pin",
    "patientid",
    "parent_id",
    "pseudo_guid",
    "left_id",
    "subject",
    "entry",
}

_GENERIC_VALUES = [
    None,
    "",
    " ",
    "\t\r\n",
    "0",
    "1",
    " 1",
    "1.0",
    "2",
    "8",
    "9",
    "11",
    "12",
    "NA",
    'a,"b"\r\nc\\',
    "é🙂",
    "_",
]
_NUMBERS = [
    "07",
    ".5",
    "5.",
    "-3",
    "+8",
    " 8.0\n",
    "12",
    "90",
    "90.005",
    "11.996",
    "NaN",
    "1d",
    "1e3",
    "1,5",
    "٣",
    ".",
]
_DATES = [
    "2020-02-29",
    " 2021-04-01\t",
    "2021-02-29",
    "2929-01-01",
    "2021-1-05",
    "1899-12-31",
    "2022-01-21",
    "####",
]
_TIMES = [
    "3/4/21 9:05",
    " 3/4/2021   09:05:07\n",
    "2021-03-14 2:30",
    "2021-03-04 24:00",
    "2/30/2020 1:00",
    "2021-03-04",
    "1/1/2929 0:00",
    "2021-03-04T09:05",
    "12/31/99 23:59:59",
    "2021-03-04 09:05:60",
    "13/1/21 9:05",
]
_STATUSES = [
    "YES",
    "NO",
    "YES BUT",
    "NE",
    "NE AGE",
    "SEE V1",
    "SEE V2",
    "SEE CR",
    "unheard of",
]
_EVENTS = ["V1", "V2", "V3", "CR", "F1", "Covid", "v1", " 2 ", "02"]


def _pick_edge_case_value(
    column: str, value: str | None, column_values: list, rng: random.Random
) -> str | None:
    strategy = rng.randrange(4)
    if strategy == 0:
        return rng.choice(column_values)
    if strategy == 1 and value:
        variants = [
            f" {value}\t",
            value.lower(),
            f"{value}_",
            f"{value}_CC",
            value.replace("_", " _\n"),
            f"{value} (V2)",
        ]
        return rng.choice(variants)
    if strategy == 2:
        if column in ("date_finished", "inst_ended"):
            return rng.choice(_TIMES)
        if "date" in column or column.endswith("_dt") or column == "dob":
            return rng.choice(_DATES)
        if "age" in column or column in ("accuracy", "insulin", "glucose"):
            return rng.choice(_NUMBERS)
        if column in ("expected", "new_value"):
            return rng.choice(_STATUSES)
        if column in ("event", "visit"):
            return rng.choice(_EVENTS)
    return rng.choice(_GENERIC_VALUES)


def write_messy_study(
    source: Path, target: Path, seed: int = 1, edge_case_rate: float = 0.08
) -> None:
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(source / f"{table_name}.parquet")
        columns = table.to_pydict()
        for field in table.schema if table_name != "data_dictionary" else ():
            values, original = columns[field.name], list(columns[field.name])
            if field.name in _PRESERVED_COLUMNS | _NON_NULL_COLUMNS or (
                field.name == "site" and "study" in columns
            ):
                continue
            hot_key = next((value for value in original if value), None)
            for row_index, value in enumerate(original):
                if field.name in _HOT_KEY_COLUMNS and value and rng.random() < 1 / 3:
                    values[row_index] = hot_key
                elif rng.random() < edge_case_rate and pa.types.is_string(field.type):
                    values[row_index] = _pick_edge_case_value(
                        field.name, value, original, rng
                    )
                elif rng.random() < edge_case_rate and pa.types.is_floating(field.type):
                    values[row_index] = rng.choice(
                        [None, float("nan"), float("inf"), -float("inf"), 0.0]
                    )
        pq.write_table(
            pa.table(columns, schema=table.schema), target / f"{table_name}.parquet"
        )
