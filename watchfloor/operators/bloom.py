"""A blocked Bloom filter stored as a table, so that it can be built and probed in parallel.

Each key sets two bits in each of the four 64-bit words of one block. At 16 bits per key, the
false positive rate is about 1 in 700. The filter is never collected on a single node, so its
size is not limited by driver or executor memory.
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007.)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.sources import files

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))
_KEYS_PER_BLOCK = 16


def save_bloom_filter(df: DataFrame, key_col: str, path: str) -> None:
    """Build and save a Bloom filter on `key_col`, sized by its approximate distinct count."""
    estimated_key_count = df.agg(F.approx_count_distinct(key_col)).first()[0]
    block_count = estimated_key_count // _KEYS_PER_BLOCK + 1
    words = (F.bit_or(mask).alias(name) for name, mask in _bit_masks(key_col).items())
    df.groupBy(_block(key_col, block_count)).agg(*words).write.parquet(f"{path}/blocks")
    files.write_json(
        df.sparkSession, f"{path}/filter.json", {"blockCount": block_count}
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, path: str, output_col: str
) -> DataFrame:
    """Flag in `output_col` whether the saved filter might contain each key (no false negatives)."""
    spark = df.sparkSession
    metadata = files.read_json(spark, f"{path}/filter.json")
    if metadata is None:
        raise UnusableInput(f"there is no stored filter at {path}")
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    might_contain = F.lit(True)
    for word, mask in _bit_masks(key_col).items():
        might_contain &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    joined = df.select("*", _block(key_col, metadata["blockCount"])).join(
        blocks, "block", "left"
    )
    return joined.select(*df.columns, might_contain.alias(output_col))


def _block(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), block_count).alias("block")


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, using successive six-bit fields of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), key_col)

    def make_mask(index: int) -> Column:
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        name: make_mask(2 * i).bitwiseOR(make_mask(2 * i + 1))
        for i, name in enumerate(_WORDS)
    }
