"""Size thresholds for selecting execution strategies. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer setting read from a DataFrame's SparkSession configuration."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table or model. Building the broadcast takes several times as much memory.
BROADCAST_BYTES = Setting("spark.nearsay.broadcastBytes", 32 << 20)

# Target number of rows a task processes at once for a join key, graph or token batch.
ROWS_PER_TASK = Setting("spark.nearsay.rowsPerTask", 500_000)

# Point count above which a grid cell is considered dense and summarized instead of compared pairwise.
CROWD_SIZE = Setting("spark.nearsay.crowdSize", 1024)

# Maximum percentage of all points in dense cells for which processing those cells separately is worthwhile.
CROWD_PERCENT = Setting("spark.nearsay.crowdPercent", 10)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
