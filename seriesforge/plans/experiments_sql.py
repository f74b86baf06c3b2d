"""DuckDB SQL equivalents of the training matrix and scaler plans in ``experiments``."""

from seriesforge.columns import MODEL_INPUTS
from seriesforge.plans.shared_sql import SPLIT_ROWS, each

_SCALED_CELLS = f"""(
    SELECT *, min(value) FILTER (split = 'train') OVER (PARTITION BY feature) AS data_min,
           max(value) FILTER (split = 'train') OVER (PARTITION BY feature) AS data_max,
           (value - data_min) / if(data_max = data_min, 1, data_max - data_min) AS scaled
    FROM (SELECT station_id, datetime, split, unnest([{each("'{c}'", MODEL_INPUTS)}]) AS feature,
                 unnest([{each("{c}::DOUBLE", MODEL_INPUTS)}]) AS value
          FROM {SPLIT_ROWS})
    QUALIFY data_min IS NOT NULL)"""

TRAINING_MATRIX = f"SELECT * FROM {SPLIT_ROWS}"

SCALER_RANGES = f"""
    SELECT feature, data_min, data_max,
           min(scaled) FILTER (split = 'train') AS train_min,
           max(scaled) FILTER (split = 'train') AS train_max,
           min(scaled) FILTER (split = 'test') AS test_min,
           max(scaled) FILTER (split = 'test') AS test_max,
           count(*) FILTER (value < data_min OR value > data_max) AS test_outside
    FROM {_SCALED_CELLS} GROUP BY ALL"""

SCALED_ROWS = f"""
    SELECT station_id, datetime, split,
           {each("max(scaled) FILTER (feature = '{c}') AS {c}", MODEL_INPUTS)}
    FROM {_SCALED_CELLS} GROUP BY ALL"""
