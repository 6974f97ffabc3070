"""Arrow functions applied to the elements of array columns, row by row and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_elements(seq: Column, change: Callable[[pa.Array], pa.Array], element: T.DataType) -> Column:
    """``change`` applied to all elements of many rows at once; it returns one ``element`` for each.

    Order and length are kept; a null array stays null.
    """
    @F.arrow_udf(T.ArrayType(element))
    def mapped(rows: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.fill_null(pc.list_value_length(rows), 0))
        ends = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
        return pa.ListArray.from_arrays(ends, change(rows.flatten()), mask=rows.is_null())

    return mapped(seq)
