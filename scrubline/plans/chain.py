"""The de-identification chain.

decode under the declared schema -> drop rows without id or name -> apply
the transform steps in order.  The filter runs before masking, so a record
whose name was NULL is dropped rather than masked into a valid-looking row.
The chain is a handful of narrow projections and one filter: no shuffle, so
it runs inside the tasks that read the input, batch or stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scrubline.operators.messages import decode_messages
from scrubline.operators.transforms import apply_transforms, require_fields

# Columns a record must carry to be kept.
REQUIRED = ("PatientId", "PatientName")


def deidentify_records(records: DataFrame, steps: Sequence[dict], required: Sequence[str] = REQUIRED, registry=None) -> DataFrame:
    """Typed records -> kept and transformed records."""
    return apply_transforms(require_fields(records, required), steps, registry)


def deidentify_messages(
    messages: DataFrame,
    schema: StructType,
    steps: Sequence[dict],
    required: Sequence[str] = REQUIRED,
    keep: Sequence[str] = (),
    registry=None,
) -> DataFrame:
    """Topic messages -> kept and transformed records (``keep`` carries transport columns)."""
    decoded = decode_messages(messages, schema, "value", keep)
    return deidentify_records(decoded, steps, required, registry)
