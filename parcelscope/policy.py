"""Business constants of the backlog: status codes, exclusions and look-backs."""

from __future__ import annotations

from dataclasses import dataclass, field

# Marker written for unknown (null) text values in backlog outputs.
UNKNOWN = "CHUA_XAC_DINH"

# Metric name of the parcel backlog in the publication ledger.
BACKLOG_METRIC = "backlog_unassigned"

# Status codes.
STATUS_DROPPED_OFF = 100
STATUS_KEYED_IN = 200
STATUS_HANDOVER_CREATED = 300
STATUS_HANDOVER_RECEIVED = 400
STATUS_OUT_FOR_DELIVERY = 500
STATUS_DELIVERED = 501
STATUS_CANCELLED = 503
STATUS_RETURNED = 504
STATUS_USE_PREVIOUS = 202

# Goods codes and their report labels: goods, letter, package.
GOODS_LABELS = {"HH": "HANG", "TH": "THU", "KH": "KIEN"}

# Statuses flagged on a parcel's history (disqualifying or closing).
FLAG_STATUSES = (107, 201, 501, 503, 504)

# Documented exclusions: statuses, id prefixes and suffixes, main services and
# holding offices whose parcels never count as backlog.
DOCUMENTED_EXCLUDED_STATUSES = (101, 107, 201, 501, 503, 504, 516, 517)
EXCLUDED_ID_PREFIXES = ("CH", "XMG")
EXCLUDED_ID_SUFFIXES = ("1P1", "BP", "DH")
EXCLUDED_SERVICES = ("GLK", "GCTP", "BHS", "VTQ")
HOLDING_OFFICES = ("TN1", "TN2", "TN3", "TN6", "PCNTT", "PTKSP", "DTHNI", "DTHCM")

# Journey rules: allowed first statuses and allowed (from, to) transitions.
JOURNEY_STARTS = (100, 200)
JOURNEY_TRANSITIONS = (
    (100, 200),
    (200, 300),
    (300, 400),
    (400, 500),
    (500, 501),
    (500, 503),
    (500, 504),
    (503, 300),
    (504, 300),
)
JOURNEY_MAX_RETURNS = 1


@dataclass(frozen=True)
class Policy:
    """What makes a parcel backlog, and how far back each job reads.

    The default policy follows the job as it runs in production: a parcel is
    closed by any status >= 500 and disqualified by 107 or 201.  The
    ``documented`` policy adds the written business rules on top: more excluded
    statuses, id patterns, main services, holding offices and the 202 fallback.
    """

    disqualifying_statuses: tuple[int, ...] = (107, 201)
    closing_from: int = STATUS_OUT_FOR_DELIVERY
    backlog_status: int = STATUS_HANDOVER_RECEIVED
    scan_days_rebuild: int = 60
    scan_days_refresh: int = 3
    waybill_days_rebuild: int = 80
    waybill_days_refresh: int = 15
    unknown: str = UNKNOWN
    documented: bool = False
    extra_excluded_statuses: tuple[int, ...] = field(default=())
    excluded_id_prefixes: tuple[str, ...] = field(default=())
    excluded_id_suffixes: tuple[str, ...] = field(default=())
    excluded_services: tuple[str, ...] = field(default=())
    holding_offices: tuple[str, ...] = field(default=())
    skip_status: int | None = None


DEFAULT_POLICY = Policy()

DOCUMENTED_POLICY = Policy(
    documented=True,
    extra_excluded_statuses=(101, 516, 517),
    excluded_id_prefixes=EXCLUDED_ID_PREFIXES,
    excluded_id_suffixes=EXCLUDED_ID_SUFFIXES,
    excluded_services=EXCLUDED_SERVICES,
    holding_offices=HOLDING_OFFICES,
    skip_status=STATUS_USE_PREVIOUS,
)
