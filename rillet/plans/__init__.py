"""Named jobs. Each public function takes ``(spark, tables_dir)``, reads the
recorded tables it needs from ``tables_dir`` and returns a DataFrame."""
