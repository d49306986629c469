"""Readers and writers for the raw tables, files and job outputs."""

from featureworks.sources.files import (scan_csv, scan_images, scan_prediction_dir,
                                        scan_token_pairs, scan_tsv, scan_word_vectors,
                                        write_by_month, write_predictions)
from featureworks.sources.tables import job_dir, read_table, scratch_dir, stored, write_csv_table

__all__ = ["job_dir", "read_table", "scratch_dir", "stored", "write_csv_table", "scan_csv", "scan_tsv",
           "scan_prediction_dir", "scan_token_pairs", "scan_word_vectors", "scan_images",
           "write_predictions", "write_by_month"]
