"""End-to-end jobs.  Every public function takes ``(spark, data_dir)``, reads
the project's tables from that folder with declared schemas and returns a
lazy DataFrame."""
