"""End-to-end jobs. Each reads its input tables from a folder, runs the operators and, where the job has an
output, writes it. The functions taking ``(spark, tables_dir)`` are the registered queries of the library."""
