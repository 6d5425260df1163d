"""DataFrame-to-DataFrame operators: shape, status, quality, ordering and sequences."""

from refinery.operators.envelope import (
    conform,
    explode_child,
    extract_fields,
    join_on_payload,
    parse_payload,
    stamp_ingest,
    unnest_envelope,
    with_date,
)
from refinery.operators.quality import (
    Split,
    audit,
    complete_rows,
    dedup,
    ordered,
    repair_abs,
    repair_by_lookup,
    repair_floor,
    reunite,
    row_count,
    split,
    split_not_null,
)
from refinery.operators.status import (
    LOADED,
    NEW,
    QUARANTINED,
    mark_by_rule,
    merge_status,
    tag_status,
    with_status,
)

__all__ = [
    "LOADED",
    "NEW",
    "QUARANTINED",
    "Split",
    "audit",
    "complete_rows",
    "conform",
    "dedup",
    "explode_child",
    "extract_fields",
    "join_on_payload",
    "mark_by_rule",
    "merge_status",
    "ordered",
    "parse_payload",
    "repair_abs",
    "repair_by_lookup",
    "repair_floor",
    "reunite",
    "row_count",
    "split",
    "split_not_null",
    "stamp_ingest",
    "tag_status",
    "unnest_envelope",
    "with_date",
    "with_status",
]
