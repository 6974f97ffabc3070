"""Scores of word-id sequences from an exported recurrent network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import pad_sequence

SEQUENCE_LENGTH = 200


def recurrent_score(ids: Column, layers: DataFrame, id_vectors: DataFrame) -> Column:
    """Sigmoid score of the first 200 ids of each row, padded at the end with 0.

    ``layers`` holds one recurrent and one dense layer (kind, shape, weights,
    bias) and ``id_vectors`` the word vectors by token_id; ids without one read
    as zeros. Both are fixed tables that do not grow with the scored rows. The
    vectors are multiplied by the input weights once, here, so that tasks only
    look up the products and advance the state.
    """
    cells = {r.kind: (np.array(r.weights, np.float64).reshape(r.shape), np.array(r.bias, np.float64))
             for r in layers.collect()}
    (weights, bias), (out_weights, out_bias) = cells["recurrent"], cells["dense"]
    width = len(weights) - len(bias)
    rows = id_vectors.select("token_id", "vector").orderBy("token_id").collect()
    known = np.array([-1] + [r.token_id for r in rows])
    inputs = np.array([np.zeros(width)] + [r.vector for r in rows], np.float64) @ weights[:width] + bias
    carry = weights[width:]

    @F.pandas_udf("double")
    def score(padded: pd.Series) -> pd.Series:
        if padded.empty:
            return pd.Series(dtype="float64")
        wanted = np.stack(padded.to_numpy())
        place = np.searchsorted(known, wanted, "right") - 1
        place[known[place] != wanted] = 0
        state = np.zeros((len(wanted), len(bias)))
        for step in place.T:
            state = np.tanh(inputs[step] + state @ carry)
        return pd.Series(1 / (1 + np.exp(-(state @ out_weights + out_bias)[:, 0])))

    return score(pad_sequence(ids, SEQUENCE_LENGTH))
