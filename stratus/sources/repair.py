"""Repairing rejected feed messages whose values are sound but were written in another way.

Some senders name fields in snake_case or put numbers in quotes. Both can be undone without a
guess. The strict decoding of ``sources.feed`` then judges the repaired message like any other.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import MESSAGE_NAMES, READING_FIELDS
from stratus.sources.feed import decode

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


class _Number(str):
    """A JSON number as it was written, so that it is passed on digit by digit."""


def _fields(pairs: list[tuple[str, object]]) -> dict[str, object]:
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("a field occurs twice")
    return fields


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no number")


_JSON = json.JSONDecoder(object_pairs_hook=_fields, parse_float=_Number, parse_int=_Number, parse_constant=_no_number)


def repaired_value(value: str | None) -> str | None:
    """The reading fields of a JSON object with camelCase names and bare numbers.

    A snake_case field gives way to a camelCase field of its name, and a text counts as a
    number only if all of it is one. Returns null where that cannot make a whole reading.
    """
    try:
        fields, parts = _JSON.decode(value or ""), []
        for column, kind in READING_FIELDS:
            name = MESSAGE_NAMES[column]
            item = fields[name if name in fields else column]
            quoted = isinstance(item, str) and kind != T.StringType() and _NUMBER.fullmatch(item)
            parts.append(f'"{name}":{item if quoted or isinstance(item, _Number) else json.dumps(item)}')
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return "{" + ",".join(parts) + "}"


def repair(messages: DataFrame) -> DataFrame:
    """Decode the rejected ones among ``messages`` again after repairing them.

    Returns them as ``feed.decode`` does (``reason`` is null for a recovered message), with the
    value as it was ``sent`` and the ``fault`` it was first rejected for. Messages that were
    admitted in the first place are left out.
    """
    bad = decode(messages).where("reason is not null")
    bad = bad.select(*messages.columns, F.col("value").alias("sent"), F.col("reason").alias("fault"))
    mended = F.udf(repaired_value, "string", useArrow=True)("value")
    return decode(bad.withColumn("value", F.coalesce(mended, "value")))
