"""Constants defined by the study protocol: cohorts, events, codebooks, instruments and statuses.

Participant-specific values are data and belong in the ``corrections`` table instead.
"""

import datetime

from visitbook.operators.events import EventLayout

# Cutoff date of the current data freeze. Jobs use it as their default output date.
FREEZE_DATE = datetime.date(2022, 2, 4)
# Date of the previous release.
LAST_RELEASE_DATE = datetime.date(2021, 11, 19)
# Number of days a site has to submit a visit's data.
GRACE_DAYS = 14

# The two studies, and the three databases of the youth study.
ADULT, YOUTH = "adult", "youth"
STUDIES = (ADULT, YOUTH)
CHILD, PARENT, TEEN = "child", "parent", "teen"
ID_PREFIXES = {ADULT: "SYA", YOUTH: "SYD"}
ID_PATTERN = rf"(?:{'|'.join(ID_PREFIXES.values())})\d{{7}}"
# ID markers that identify practice records and visits superseded by a repeat visit.
PRACTICE_MARKERS = ("TEST", "TRAINING")
SUPERSEDED_MARKER = "CC"

# Whether an event appears in the child database, the parent database or both.
PARENT_AND_CHILD = "parentandchild"
CHILD_ONLY = "child_only"
PARENT_ONLY = "parent_only"

# V1 to V3 are in-person visits and CR is the remote visit. Only these have a pin and instrument data.
IN_PERSON_VISITS = ("V1", "V2", "V3")
REMOTE_VISIT = "CR"
VISITS = {ADULT: ("V1", "V2", REMOTE_VISIT), YOUTH: IN_PERSON_VISITS}
ALL_VISITS = (*IN_PERSON_VISITS, REMOTE_VISIT)

# Event layouts per database: event name and code, followed by the registration, date and age columns.
EVENTS = {
    ADULT: (
        EventLayout("visit_1_arm_1", "V1", "visit", "v1_date", "age", label="1.V1"),
        EventLayout(
            "follow_up_1_arm_1", "F1", "visit3", "v3_date", "age_v3", label="2.F1"
        ),
        EventLayout("visit_2_arm_1", "V2", "visit2", "v2_date", "age_v2", label="3.V2"),
        EventLayout(
            "follow_up_2_arm_1", "F2", "visit4", "v3_date", "age_v3", label="4.F2"
        ),
        EventLayout(
            "follow_up_3_arm_1", "F3", "visit5", "v3_date", "age_v3", label="5.F3"
        ),
        EventLayout(
            "actigraphy_arm_1", "A", "visit6", "v6_startdate", "age_v6", label="6.A"
        ),
        EventLayout(
            "covid_arm_1",
            "Covid",
            "visit7",
            "covid_dt",
            label="7.Covid1",
            form_status="covid_complete",
        ),
        EventLayout(
            "covid_arm_1",
            "Covid",
            "visit8",
            "bt_covid_dt",
            label="8.Covid2",
            form_status="covid_2_complete",
            registered_as="8",
        ),
        EventLayout(
            "covid_remote_arm_1",
            "CR",
            "visit9",
            "rt_covid_dt",
            label="9.Covid Remote",
            form_status="covid_remote_complete",
        ),
    ),
    CHILD: (
        EventLayout("visit_1_arm_1", "V1", "visit", "intake_date", "age"),
        EventLayout("follow_up_arm_1", "F1", "visit4", "intake_date", "age"),
        EventLayout("visit_2_arm_1", "V2", "visit2", "intake_date", "age"),
        EventLayout("visit_3_arm_1", "V3", "visit3", "intake_date", "age"),
        EventLayout(
            "covid_2_arm_1",
            "Covid2",
            "visit8",
            "covidy_dt",
            "covidy_age",
            form_status="covid_2_complete",
        ),
    ),
    PARENT: (
        EventLayout("visit_1_arm_1", "V1", "visit", "intake_date", always_kept=True),
        EventLayout("follow_up_arm_1", "F1", "visit4", "intake_date"),
        EventLayout("visit_2_arm_1", "V2", "visit2", "intake_date"),
        EventLayout("visit_3_arm_1", "V3", "visit3", "intake_date"),
        EventLayout(
            "covid_arm_1", "Covid", "visit7", "covid_dt", form_status="covid_complete"
        ),
        EventLayout(
            "covid_2_arm_1",
            "Covid2",
            "visit8",
            "covidy_dt",
            form_status="covid_2_complete",
        ),
    ),
    TEEN: (
        EventLayout(
            "visit_arm_1", "V1", "visit_type", "intake_date", "age", always_kept=True
        ),
        EventLayout(
            "follow_up_arm_1", "F1", "visit", "v3_date", "age_v3", always_kept=True
        ),
        EventLayout(
            "covid_arm_1", "Covid", "visit7", "covid_dt", form_status="covid_complete"
        ),
        EventLayout(
            "covid_2_arm_1",
            "Covid2",
            "visit8",
            "covid18_dt",
            "covid18_age",
            always_kept=True,
        ),
    ),
}
DATABASES = {ADULT: (ADULT,), YOUTH: (CHILD, PARENT, TEEN)}
# Identity and demographics are entered on a record's V1 row only.
BASELINE_EVENTS = {database: layouts[0].name for database, layouts in EVENTS.items()}

# Codebooks. Adults report race as a single code; youths and parents use checkboxes, which map to those codes.
SEX_LABELS = {"1": "M", "2": "F"}
RACE_LABELS = {
    "1": "American Indian/Alaska Native",
    "2": "Asian",
    "3": "Black or African American",
    "4": "Hawaiian or Pacific Islander",
    "5": "White",
    "6": "More than one race",
    "99": "Unknown or not reported",
}
RACE_BOXES = {"10": "5", "11": "3", "12": "1", "14": "4", "18": "2", "25": "6"}
RACE_SEVERAL, RACE_UNKNOWN = "6", "99"
ETHNIC_GROUPS = (
    "Hispanic or Latino",
    "Not Hispanic or Latino",
    "Unknown or not reported",
)
ADULT_ETHNIC_LABELS = dict(zip(("1", "2", "3"), ETHNIC_GROUPS))
YOUTH_ETHNIC_LABELS = dict(zip(("1", "0", "9"), ETHNIC_GROUPS))

# Instruments with a status in the inventories. Interviews end in _t if the youth answered and _p if a parent did.
ADULT_INSTRUMENTS = ("battery", "cognitive", "q", "interview")
YOUTH_TESTS = ("battery", "battery_parent", "cognitive", "task", "q")
YOUTH_INTERVIEWS = ("interview_t", "interview_p", "mood_t", "mood_p")
INSTRUMENTS = {ADULT: ADULT_INSTRUMENTS, YOUTH: (*YOUTH_TESTS, *YOUTH_INTERVIEWS)}

# Statuses assigned by the rules, followed by the full list of statuses in use.
FOUND = "YES"
FOUND_UNEXPECTEDLY = "YES BUT"
MISSING = "NO"
NOT_EXPECTED = "NE"
NOT_AT_THIS_AGE = "NE AGE"
PERMANENTLY_MISSING = "NE PM"
FILED_UNDER = {"V1": "SEE V1", "V2": "SEE V2"}
STATUSES_WITH_DATA = (FOUND, FOUND_UNEXPECTEDLY)
STATUSES = (
    *STATUSES_WITH_DATA,
    MISSING,
    NOT_EXPECTED,
    NOT_AT_THIS_AGE,
    PERMANENTLY_MISSING,
    *FILED_UNDER.values(),
    "NE TICKET",
    "NE X",
    "SEE CR",
    "SEE DOUBLE",
)

# Imaging labels assigned by the rules. Corrections may specify other imaging projects.
STAGED = "STAGED"
BEHAVIORAL_ONLY = "Behavioral Only"

# Ages above 90 are personally identifying. Archives reject ages above 1,260 months, so those are reduced by 63.
MAX_OPEN_TIER_AGE = 90.0
ARCHIVE_MAX_MONTHS = 1260
ARCHIVE_MONTHS_SHIFT = 63
