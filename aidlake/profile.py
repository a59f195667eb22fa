"""Names and fixed values of the aid-activity data standard.

Everything specific to the standard lives here; the operators themselves work
on any nested records and any weighted dimensions.
"""

from __future__ import annotations

ACTIVITY = "activity"
ORGANISATION = "organisation"

# Root and record element names per record kind.
ROOT_ELEMENT = {ACTIVITY: "iati-activities", ORGANISATION: "iati-organisations"}
RECORD_ELEMENT = {ACTIVITY: "iati-activity", ORGANISATION: "iati-organisation"}

# Records whose root carries no version attribute are read as this version.
DEFAULT_VERSION = "1.01"

# Version 1 word codes and their version 2 numeric codes (exact, case-sensitive
# match; any other value is dropped).
ORGANISATION_ROLE_CODES = {"Funding": "1", "Accountable": "2", "Extending": "3", "Implementing": "4"}
ACTIVITY_DATE_TYPE_CODES = {"start-planned": "1", "start-actual": "2", "end-planned": "3", "end-actual": "4"}
SECTOR_VOCABULARY_CODES = {
    "DAC": "1", "DAC-3": "2", "COFOG": "3", "NACE": "4", "NTEE": "5", "ADT": "6", "RO2": "98", "RO": "99",
}
POLICY_MARKER_VOCABULARY_CODES = {"DAC": "1", "RO": "99"}
TRANSACTION_TYPE_CODES = {
    "IF": "1", "C": "2", "D": "3", "E": "4", "IR": "5", "LR": "6", "R": "7", "QP": "8", "QS": "9", "CG": "10",
}

# Paths (below the activity record) of the version 1 codes upgraded above.
V1_CODE_PATHS = {
    ("participating-org", "@role"): ORGANISATION_ROLE_CODES,
    ("activity-date", "@type"): ACTIVITY_DATE_TYPE_CODES,
    ("sector", "@vocabulary"): SECTOR_VOCABULARY_CODES,
    ("policy-marker", "@vocabulary"): POLICY_MARKER_VOCABULARY_CODES,
    ("transaction", "transaction-type", "@code"): TRANSACTION_TYPE_CODES,
}

# Spatial reference given to points built from version 1 coordinates.
EPSG_4326 = "http://www.opengis.net/def/crs/EPSG/0/4326"

# The document link added for the first version 1 activity website.
WEBSITE_LINK_FORMAT = "text/html"
WEBSITE_LINK_CATEGORY = "A12"
WEBSITE_LINK_TITLE = "Activity website"
WEBSITE_LINK_LANG = "en"

# Type given to version 1 other identifiers.
# Version 1 path of the flags of a donor-reporting section, and its later name.
RENAMED_FLAGS = (("crs-add", "aidtype-flag"), ("crs-add", "other-flags"))
V1_OTHER_IDENTIFIER_TYPE = "A9"

# Activity dates pivoted onto the activity row, by date type code.
PIVOTED_DATES = {"1": "plannedstart", "2": "actualstart", "3": "plannedend", "4": "actualend"}

# The codelist whose mappings are replaced by two fixed activity paths.
COUNTRY_CODELIST = "Country"
COUNTRY_PATHS = ("//iati-activity/recipient-country/@code", "//iati-activity/transaction/recipient-country/@code")
# The codelist of standard versions, never used for decoding.
VERSION_CODELIST = "Version"

# Transaction types counted as spending: disbursement and expenditure.
SPEND_TYPES = ("3", "4")

# Default reference date of currency conversion and how far back the rate month is floored.
DEFAULT_AS_OF = "2026-12-31"
RATE_FLOOR_DAYS = 60

# Error text for non-object items met inside lists of objects.
NON_OBJECT_ERROR = "A non object is in array of objects"

# Paths the named tables read, always present in the record layout even when
# the element dictionary lacks a node. "[]" marks a repeated element; "@x" is an
# attribute, "$" element text, "narrative" a list of narratives, other last
# names are text elements.
REQUIRED_PATHS = {
    ACTIVITY: [
        "@default-currency", "@last-updated-datetime", "iati-identifier", "reporting-org/@ref", "title/narrative", "activity-status/@code",
        "activity-date[]/@type", "activity-date[]/@iso-date",
        "transaction[]/@ref", "transaction[]/transaction-type/@code", "transaction[]/transaction-date/@iso-date",
        "transaction[]/value/$", "transaction[]/value/@currency", "transaction[]/value/@value-date",
        "transaction[]/description/narrative", "transaction[]/recipient-country/@code",
        "transaction[]/recipient-region/@code", "transaction[]/recipient-region/@vocabulary",
        "transaction[]/provider-org/@provider-activity-id", "transaction[]/sector[]/@code",
        "transaction[]/sector[]/@vocabulary",
        "sector[]/@code", "sector[]/@vocabulary", "sector[]/@percentage",
        "recipient-country[]/@code", "recipient-country[]/@percentage",
        "recipient-region[]/@code", "recipient-region[]/@vocabulary", "recipient-region[]/@percentage",
        "participating-org[]/@ref", "participating-org[]/@role", "participating-org[]/@type",
        "participating-org[]/narrative", "description[]/@type", "description[]/narrative",
        "budget[]/@type", "budget[]/@status", "budget[]/period-start/@iso-date", "budget[]/period-end/@iso-date",
        "budget[]/value/$", "budget[]/value/@currency", "budget[]/value/@value-date",
        "result[]/indicator[]/@ascending", "result[]/indicator[]/period[]/period-start/@iso-date",
        "result[]/indicator[]/period[]/period-end/@iso-date", "result[]/indicator[]/period[]/target[]/@value",
        "result[]/indicator[]/period[]/actual[]/@value",
        "location[]/name/narrative", "location[]/point/@srsName", "location[]/point/pos",
        "related-activity[]/@ref", "related-activity[]/@type",
        "document-link[]/@url", "document-link[]/@format", "document-link[]/title/narrative",
        "document-link[]/category[]/@code", "document-link[]/language[]/@code",
        "other-identifier[]/@ref", "other-identifier[]/@type", "other-identifier[]/owner-org/@ref",
        "other-identifier[]/owner-org/narrative",
    ],
    ORGANISATION: [
        "@default-currency", "@last-updated-datetime", "organisation-identifier", "name/narrative",
        "reporting-org/@ref", "total-budget[]/@status", "total-budget[]/period-start/@iso-date",
        "total-budget[]/period-end/@iso-date", "total-budget[]/value/$", "total-budget[]/value/@currency",
        "total-budget[]/value/@value-date", "recipient-country-budget[]/recipient-country/@code",
        "recipient-country-budget[]/period-start/@iso-date", "recipient-country-budget[]/period-end/@iso-date",
        "recipient-country-budget[]/value/$", "recipient-country-budget[]/value/@currency",
        "document-link[]/category[]/@code", "document-link[]/language[]/@code",
    ],
}
