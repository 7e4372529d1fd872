import pyarrow.parquet as pq
import pytest
