"""End-to-end jobs. Each public function of (spark, tables_dir) reads the warehouse folder,
runs one job over whole tables and returns its result as a DataFrame."""
