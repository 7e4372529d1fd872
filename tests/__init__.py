import os

import pytest

# With multithreaded BLAS, the reference solvers have hung in a process that had started Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

pytest.register_assert_rewrite("tests.tables")
