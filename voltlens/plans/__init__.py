"""Domain jobs: each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame over the raw tables stored under ``data_dir``.

Reference SQL constants beside the jobs state the same results in portable SQL over the
raw tables registered as views under their names; the test suite compares both.
"""
