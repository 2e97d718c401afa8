"""Data dictionary: field definitions for each dataset, including which fields are withheld from the open tier."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from visitbook.functions.codes import field_of
from visitbook.functions.text import WHITESPACE


@dataclass(frozen=True)
class Field:
    """Metadata for one question or measure. ``kind`` is the field type, such as date, number, radio or checkbox."""

    dataset: str
    name: str
    form: str
    kind: str
    choices: str | None
    withheld: bool

    @property
    def labels(self) -> dict[str, str]:
        """The code-to-label mapping parsed from ``choices``, which has the format ``1, Never | 2, Rarely``."""
        entries = (
            []
            if self.choices is None
            else [entry.partition(",") for entry in self.choices.split("|")]
        )
        return {
            code.strip(WHITESPACE): label.strip(WHITESPACE)
            for code, _, label in entries
        }


class DataDictionary:
    """Field metadata for all datasets, collected to the driver because it determines which columns a plan selects.

    The dictionary describes columns, so its size scales with the table schemas rather than with row counts.
    """

    def __init__(self, table: DataFrame):
        fields_df = table.select(
            "dataset", "field_name", "form_name", "field_type", "choices", "withheld"
        )
        self.fields = [
            Field(*row[:-1], withheld=row.withheld == "y")
            for row in fields_df.collect()
        ]

    def describe(self, dataset: str, columns: Iterable[str]) -> dict[str, Field]:
        """Map each column to its field, skipping unknown columns. Columns in a checkbox group share one field."""
        fields = {
            field.name: field for field in self.fields if field.dataset == dataset
        }
        return {
            name: fields[field_of(name)] for name in columns if field_of(name) in fields
        }

    def withheld_fields(self, dataset: str) -> list[str]:
        """Return the names of the fields that must be excluded from the open tier."""
        return [
            field.name
            for field in self.fields
            if field.dataset == dataset and field.withheld
        ]

    def withheld_columns(self, dataset: str, columns: Iterable[str]) -> list[str]:
        """Return the columns that must be excluded from the open tier."""
        return [
            name
            for name, field in self.describe(dataset, columns).items()
            if field.withheld
        ]

    def policy_faults(self, dataset: str, columns: Iterable[str]) -> list[str]:
        """Return validation errors if the dataset is not in the dictionary or a withheld field has no column.

        An unmatched withheld field is usually a typo, which would cause the real column to be published.
        """
        if not any(field.dataset == dataset for field in self.fields):
            return [f"the dictionary does not describe dataset {dataset}"]
        return find_unmatched_fields(
            self.withheld_fields(dataset), dataset, map(field_of, columns)
        )


def find_unmatched_fields(
    withheld: Iterable[str], dataset: str, present: Iterable[str]
) -> list[str]:
    """Return an error message for each withheld field that is missing from ``present``."""
    return [
        f"withheld field {name} of dataset {dataset} has no column"
        for name in sorted({*withheld} - {*present})
    ]
