"""Queries that replay recorded tables through the streaming jobs, stopping after each delivery.

Each query returns the job's output table once the stream has caught up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.jobs.feed import LiveVerdicts
from heatledger.operators.cycles import enrich_cycles
from heatledger.schemas import MEASURES, STORED_READING_KEY
from heatledger.session import frees_scratch
from heatledger.sources.dataset import Dataset
from heatledger.sources.store import Store
from heatledger.sources.table_set import TableSet
from heatledger.streaming import monitors
