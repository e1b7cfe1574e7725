"""Parser for the raw lines of completed quantile files. Malformed lines never raise an error."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    regexp_extract,
    when,
)

from shelfcast.cluster import materialize
from shelfcast.functions.quantiles import QUANTILES
from shelfcast.functions.text import split_csv_line, is_full_match
from shelfcast.operators.dataset import FORECAST_SPLITS
from shelfcast.operators.joins import hot_key_join, lookup_join
from shelfcast.operators.lines import HEADER, OK, mark_superseded
from shelfcast.operators.submission import step_columns

ID_PARTS = ("series_id", "quantile", "split")

_LABEL_PATTERN = "|".join(re.escape(quantile.label) for quantile in QUANTILES)
_ID_PATTERN = rf"(?s)\A(.*)_({_LABEL_PATTERN})_({'|'.join(FORECAST_SPLITS)})\z"
_NUMBER_PATTERN = r"-?[0-9]{1,20}(\.[0-9]{1,20})?([eE][-+]?[0-9]{1,2})?"


def parse(lines: DataFrame, catalog: DataFrame, horizon: int) -> DataFrame:
    """Parse each line into a ``status`` and, for ``ok`` lines, the ID components and the values ``f1``, ``f2``, etc.

    Each line contains an ID and ``horizon`` values. The ID is the first field unless the file's header puts it last,
    and must reference a series in the catalog. When valid lines in a file share an ID, all but the last are marked
    ``superseded``.
    """
    fields = col("fields")
    has_valid_length = array_size("fields").eqNullSafe(horizon + 1)
    tokenized = lines.withColumn("fields", split_csv_line("raw_line"))
    is_id_last_header = has_valid_length & (get(fields, horizon) == "id")
    layouts = materialize(
        tokenized.groupBy("file_name").agg(bool_or(is_id_last_header).alias("id_last"))
    )
    id_field = get(fields, when(col("id_last"), horizon).otherwise(0))
    raw_values = F.slice(fields, when(col("id_last"), 1).otherwise(2), horizon)
    parsed = lookup_join(tokenized, layouts, ["file_name"], "line_id").select(
        *lines.columns,
        when(~has_valid_length, "field_count")
        .when(id_field == "id", HEADER)
        .alias("status"),
        *(
            regexp_extract(coalesce(id_field, lit("")), _ID_PATTERN, n).alias(name)
            for n, name in enumerate(ID_PARTS, 1)
        ),
        when(
            forall(raw_values, lambda text: is_full_match(text, _NUMBER_PATTERN)),
            raw_values.try_cast("array<double>"),
        ).alias("values"),
    )

    known_series = catalog.select(
        col("id").alias("series_id"), lit(True).alias("known")
    ).distinct()
    validation_status = (
        when(isnull("known"), "bad_id")
        .when(isnull("values"), "bad_value")
        .otherwise(OK)
    )
    joined = hot_key_join(
        materialize(parsed), known_series, ["series_id"], "line_id", "left"
    )
    validated = materialize(
        joined.withColumn("status", coalesce("status", validation_status))
    )

    output_columns = {name: col(name) for name in ID_PARTS}
    output_columns |= {
        name: get("values", index) for index, name in enumerate(step_columns(horizon))
    }
    return mark_superseded(validated, ["file_name", *ID_PARTS], ["line_id"]).select(
        *lines.columns,
        "status",
        *(
            when(col("status") == OK, value).alias(name)
            for name, value in output_columns.items()
        ),
    )
