"""Windows, joins, quantiles and transforms that stay exact on data heavily skewed toward one meter, day or second."""
