"""Intervals for mean grades by resampling.

Drawing a subject's grades anew is drawing how often each grade value occurs.  So
the grades are counted by value first, and the work of resampling does not grow with
their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import cents, mean_of_cents
from etoile.operators.indicators import graded

#: Times that the grades of a subject are drawn anew.
DRAWS = 2000


def subject_mean_intervals(fact: DataFrame, level: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """Each subject's grade count and mean, and the interval that holds ``level`` of the resampled means.

    The draws depend on the subject and its grades alone, so a rerun gives the same bounds.
    """
    counts = graded(fact).groupBy("id_DimMatiere_FK", cents("note").alias("_cents")).agg(F.count("*").alias("_n"))

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_cents")
        n, values = rows["_n"].to_numpy(), rows["_cents"].to_numpy()
        subject = int(rows["id_DimMatiere_FK"].iloc[0])
        random = np.random.default_rng([abs(subject), int(n.sum())])
        means = np.concatenate([random.multinomial(n.sum(), n / n.sum(), size=100) @ values for _ in range(-(-draws // 100))]) / n.sum() / 100
        low, high = np.quantile(means, [(1 - level) / 2, (1 + level) / 2])
        return pd.DataFrame({"id_DimMatiere_FK": [subject], "nb_notes": [n.sum()], "_s": [int(n @ values)], "borne_basse": [low], "borne_haute": [high]})

    found = counts.groupBy("id_DimMatiere_FK").applyInPandas(
        bounds, "id_DimMatiere_FK bigint, nb_notes bigint, _s bigint, borne_basse double, borne_haute double"
    )
    return found.select("id_DimMatiere_FK", "nb_notes", mean_of_cents("_s", "nb_notes").alias("moyenne"), "borne_basse", "borne_haute")
