"""Fixed schemas of the inputs and outputs.  No schema is ever inferred."""

from pyspark.sql import types as T

# One delivery of a feed message, as a message queue hands it over.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# One typed OHLCV bar as delivered in batch files.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("bar_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# One raw line of a history CSV file.
HISTORY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_FIELDS = ("open", "high", "low", "close")
NUMBER_FIELDS = PRICE_FIELDS + ("volume",)

TICK_COLUMNS = ("message_id", "symbol", "ts") + NUMBER_FIELDS + ("id",)
