"""Unnesting arrays parsed from JSON text.

``posexplode`` makes Spark infer a ``size(array) > 0 AND array IS NOT NULL``
filter on the generator's input and push it below the projection that
parses the text, so every row's JSON would be parsed once for the filter
and again for the generator.  ``posexplode_outer`` infers no filter; its
extra row for an empty or NULL array is the one row whose position is
NULL, so dropping it gives exactly the rows of ``posexplode`` with one parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array: Column, keep: Sequence[str | Column], pos: str = "posicao",
           value: str = "elemento") -> DataFrame:
    """One row per element of ``array``: the ``keep`` columns, the 0-based position and the element.

    Same rows as ``posexplode`` (NULL elements included, nothing for an
    empty or NULL array), with the array expression evaluated once per row.
    """
    return (df.select(*keep, F.posexplode_outer(array).alias(pos, value))
              .where(F.col(pos).isNotNull()))
