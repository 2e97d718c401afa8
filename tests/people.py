"""Helpers for adding synthetic participants and their data to a ``SmallStudy``."""

from datetime import datetime

V1 = "visit_1_arm_1"
V2 = "visit_2_arm_1"
REMOTE = "covid_remote_arm_1"


def adult(study, record_id, subject, **overrides):
    baseline = {
        "visit": "1",
        "v1_date": "2018-05-06",
        "dob": "1925-01-01",
        "age": "93.3",
        "site": "1",
    }
    study.add(
        "adult_export",
        record_id=record_id,
        event_name=V1,
        subject_id=subject,
        **baseline | overrides
    )


def child(study, record_id, subject, **overrides):
    baseline = {
        "subject_id": subject,
        "visit": "1",
        "intake_date": "2020-01-01",
        "age": "10",
        "site": "1",
    }
    study.add(
        "youth_export",
        source_db="child",
        record_id=record_id,
        event_name=V1,
        **baseline | overrides
    )


def parent(study, record_id, event_name, **values):
    study.add(
        "youth_export",
        source_db="parent",
        record_id=record_id,
        event_name=event_name,
        **values
    )


def score(study, pin, date_finished=None, **overrides):
    defaults = {"study": "adult", "site": "1", "uploaded_at": datetime(2021, 1, 1)}
    study.add(
        "battery_scores", pin=pin, date_finished=date_finished, **defaults | overrides
    )


def describe(
    study, dataset, field_name, withheld=None, kind="text", choices=None, form_name="f"
):
    entry = {
        "field_name": field_name,
        "form_name": form_name,
        "field_type": kind,
        "withheld": withheld,
        "choices": choices,
    }
    return study.add("data_dictionary", dataset=dataset, **entry)


def answer(study, pin, item_id, **overrides):
    defaults = {
        "inst": "Shape Match v2",
        "study": "adult",
        "site": "1",
        "uploaded_at": datetime(2021, 1, 1),
    }
    study.add("battery_items", pin=pin, item_id=item_id, **defaults | overrides)
