"""Priors and likelihoods of the six-segment model, from a table or the built-in defaults."""

from pyspark.sql import DataFrame

Likelihoods = dict[str, dict[int, tuple[float, ...]]]

# Sanity limit: a valid model has only a few bands for each of its twelve features.
MAX_MODEL_ROWS = 100_000

# Proportion of businesses in segments 1 to 6.
DEFAULT_PRIORS = (0.1560, 0.1322, 0.1583, 0.2029, 0.1706, 0.1799)
# Custom priors are stored in the model as band 0 of this pseudo-feature.
PRIOR_KEY = "prior"

# Maps feature -> band -> likelihood of that band in segments 1 to 6.
DEFAULT_MODEL: Likelihoods = {
    "ult_revenue_band": {
        1: (0.0197, 0.62209, 0.04369, 0.04545, 0.73423, 0.6453),
        2: (0.00985, 0.05814, 0.00485, 0.12879, 0.14865, 0.10684),
        3: (0, 0.02907, 0.00485, 0.10985, 0.02252, 0.01282),
        4: (0, 0.02907, 0, 0.19697, 0.00901, 0.02137),
        5: (0.01478, 0.01163, 0, 0.11364, 0.01351, 0.00855),
        6: (0.00985, 0.00581, 0, 0.11742, 0.0045, 0.01709),
        7: (0.03448, 0.02907, 0.0534, 0.12879, 0, 0.00855),
        8: (0.04926, 0.01163, 0.06796, 0.07197, 0.0045, 0.01282),
        9: (0.02956, 0.00581, 0.10194, 0.03409, 0.00901, 0.01282),
        10: (0.83251, 0.19767, 0.7233, 0.05303, 0.05405, 0.15385),
    },
    "here_band": {
        1: (0.23153, 0.86628, 0.11165, 0.14394, 0.95495, 0.87607),
        2: (0.10345, 0.06977, 0.12621, 0.5, 0.01351, 0.04274),
        3: (0.27094, 0.04651, 0.36408, 0.31818, 0.02252, 0.07265),
        4: (0.10345, 0.01163, 0.1165, 0.03788, 0.00901, 0.00427),
        5: (0.21675, 0.00581, 0.20388, 0, 0, 0.00427),
        6: (0.05911, 0, 0.07282, 0, 0, 0),
        7: (0.01478, 0, 0.00485, 0, 0, 0),
    },
    "staff_band": {
        1: (0.12808, 0.99419, 0.09223, 0.01515, 0.98649, 0.98718),
        2: (0.0197, 0.00581, 0.1165, 0.98485, 0.01351, 0.01282),
        3: (0.85222, 0, 0.79126, 0, 0, 0),
    },
    "industry_band": {
        0: (0.00985, 0.13953, 0.02427, 0.00758, 0.11261, 0.1453),
        1: (0, 0, 0, 0.01515, 0.00901, 0.00427),
        2: (0, 0.00581, 0, 0, 0, 0),
        3: (0, 0.01744, 0, 0.04924, 0.07658, 0.02137),
        4: (0.24138, 0.06977, 0.21845, 0.23106, 0.06757, 0.0812),
        5: (0.05911, 0.06977, 0.07282, 0.05682, 0.05856, 0.04701),
        6: (0.03941, 0.05814, 0.01456, 0.10227, 0.10811, 0.04701),
        7: (0.14778, 0.09884, 0.07767, 0.06439, 0.11712, 0.17521),
        8: (0.15764, 0.07558, 0.15049, 0.10227, 0.0991, 0.10684),
        9: (0.34483, 0.46512, 0.44175, 0.37121, 0.35135, 0.37179),
    },
    "minority_band": {
        0: (0.98387, 0.94083, 1, 0.96234, 0.99492, 0.99074),
        1: (0.01613, 0.05917, 0, 0.03766, 0.00508, 0.00926),
    },
    "population_band": {
        1: (0.08374, 0.01744, 0, 0.0947, 0.11261, 0.07692),
        2: (0, 0.01163, 0.00971, 0.03409, 0.00901, 0),
        3: (0, 0.04651, 0.01942, 0.0303, 0.00901, 0.05983),
        4: (0.01478, 0.01744, 0.02427, 0.07576, 0.07658, 0.02991),
        5: (0.06404, 0.05233, 0.15049, 0.07197, 0.0991, 0.11538),
        6: (0.05419, 0.24419, 0.08252, 0.14015, 0.13964, 0.07692),
        7: (0.78325, 0.61047, 0.71359, 0.55303, 0.55405, 0.64103),
    },
    "revenue_band": {
        1: (0.13793, 0.95349, 0.12621, 0.19318, 0.95045, 0.97009),
        2: (0.2069, 0.04651, 0.35922, 0.79545, 0.04505, 0.02564),
        3: (0.65517, 0, 0.51456, 0.01136, 0.0045, 0.00427),
    },
    "per_employee_band": {
        1: (0.11299, 0.59048, 0.1087, 0.12791, 0.55249, 0.55975),
        2: (0.32203, 0.28571, 0.43478, 0.53488, 0.34807, 0.34591),
        3: (0.56497, 0.12381, 0.45652, 0.33721, 0.09945, 0.09434),
    },
    "age_band": {
        1: (0.04469, 0.23148, 0.05851, 0.03937, 0.1676, 0.19876),
        2: (0.10615, 0.43519, 0.1117, 0.12992, 0.40223, 0.43478),
        3: (0.26816, 0.24074, 0.19149, 0.33071, 0.28492, 0.26087),
        4: (0.29609, 0.05556, 0.22872, 0.3189, 0.11173, 0.08696),
        5: (0.28492, 0.03704, 0.40957, 0.1811, 0.03352, 0.01863),
    },
    "size_band": {
        1: (0.14778, 1, 0.20388, 0.98485, 1, 1),
        2: (0.23645, 0, 0.25243, 0.01515, 0, 0),
        3: (0.61576, 0, 0.54369, 0, 0, 0),
    },
    "manufacturing_band": {
        0: (0.36453, 0.08721, 0.24272, 0.30682, 0.18018, 0.15385),
        1: (0.63547, 0.91279, 0.75728, 0.69318, 0.81982, 0.84615),
    },
}


def get_priors(model: Likelihoods) -> tuple[float, ...]:
    """Return the model's priors, falling back to ``DEFAULT_PRIORS``."""
    return model.get(PRIOR_KEY, {}).get(0, DEFAULT_PRIORS)


def load_likelihoods(model_df: DataFrame | None) -> Likelihoods:
    """Collect a ``segment_model`` table into a dict, or return the default model if given None."""
    if model_df is None:
        return DEFAULT_MODEL
    segment_cols = [f"seg{segment}" for segment in range(1, len(DEFAULT_PRIORS) + 1)]
    rows = model_df.select("feature", "band", *segment_cols).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"A segment model cannot have more than {MAX_MODEL_ROWS} rows")
    model: Likelihoods = {}
    for feature, band, *likelihoods in rows:
        model.setdefault(feature, {})[band] = tuple(likelihoods)
    return model
