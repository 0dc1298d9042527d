"""Queries over incoming JSON files.

For jobs that read a folder of files, the archived file bodies are first written to a folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.instants import offset_minutes, utc_day
from heatledger.operators import fleet
from heatledger.schemas import LOT_FIELDS, LOT_KEY, MEASURES, READING_KEY
from heatledger.session import frees_scratch, stash
from heatledger.sources.dataset import Dataset
from heatledger.sources.store import Store
from heatledger.sources.table_set import publish
