"""Jobs: each public function takes a SparkSession and the folder of tables and
returns a DataFrame. Helpers that return richer results (fitted models, reports) sit
beside them."""
