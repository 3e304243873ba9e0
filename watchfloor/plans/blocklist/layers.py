"""The tables that can block a hash. A check requires the blocklist; the others are optional."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from watchfloor.sources.tables import load_table

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError, OSError)


class OptionalLayer:
    """A table that is loaded lazily when a request needs it, and may be unavailable.

    `rows` is None until the table is opened, and is reset to None when a `failure` is recorded.
    """

    def __init__(self, name: str, opener: Callable[[], DataFrame]) -> None:
        self.name = name
        self.rows: DataFrame | None = None
        self.failure: str | None = None
        self._opener = opener

    def open(self) -> None:
        """Open the table. On a read error, record the cause and log a warning."""
        try:
            self.rows = self._opener()
        except READ_ERRORS as error:
            self._give_up(error)

    def fails_to_read(self) -> bool:
        """Scan an open table in isolation to determine whether it caused a job failure."""
        try:
            if self.rows is not None:
                self.rows.write.format("noop").mode("append").save()
        except READ_ERRORS as error:
            self._give_up(error)
            return True
        return False

    def _give_up(self, error: Exception) -> None:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        self.rows, self.failure = (
            None,
            str(cause).partition("\n")[0] or type(error).__name__,
        )
        log.warning("checking without the %s layer: %s", self.name, self.failure)


@dataclass(frozen=True)
class Layers:
    """The blocklist and optional layers used by a check."""

    blocklist: DataFrame
    indicators: OptionalLayer
    reputation: OptionalLayer

    @classmethod
    def in_folder(cls, blocklist: DataFrame, data_dir: str) -> "Layers":
        """Combine a blocklist with the optional tables in `data_dir`, which may be missing."""

        def make_layer(name: str) -> OptionalLayer:
            return OptionalLayer(
                name, lambda: load_table(blocklist.sparkSession, data_dir, name)
            )

        return cls(blocklist, make_layer("indicators"), make_layer("reputation"))

    def failures(self) -> dict[str, str]:
        """Return the error message of each unavailable layer, keyed by layer name."""
        optional_layers = (self.indicators, self.reputation)
        return {layer.name: layer.failure for layer in optional_layers if layer.failure}
