"""End-to-end jobs. Each job takes a SparkSession and the folder holding the
input tables (one ``<name>.parquet`` dataset per table) and returns a
DataFrame; jobs that write outputs put them in a fresh folder under the
session's shared work folder unless given ``out_dir``."""
