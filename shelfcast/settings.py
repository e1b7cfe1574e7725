"""User-configurable settings. Days are 1-based indexes into the calendar."""

from __future__ import annotations

from dataclasses import dataclass, field

from shelfcast.functions.quantiles import (
    DEFAULT_INTERVALS,
    Quantile,
    central_quantiles,
    validate_intervals,
)

VARIANCE_MODES = ("default", "inverse")


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for the depth-2 boosted trees fitted to each series."""

    trees: int = 350
    learning_rate: float = 0.1
    # Features with more distinct values than this are binned by quantile. With None, every split point is considered,
    # which lets a tree mistake noise in the last few days for a level shift.
    max_bins: int | None = 256
    # Series are fitted and saved in batches of this many per cluster core, up to a minute of work. An interruption
    # loses only in-flight batches. This does not affect the fits, so changing it does not invalidate stored ones.
    series_per_core: int = field(default=500, repr=False)


@dataclass(frozen=True)
class ShardSettings:
    """Settings for sharding the training rows of all series. The shard count affects the trained network."""

    # A shard must be cheap to retry, yet hold enough rows to train on.
    most_rows: int = 1_000_000
    least_rows: int = 10_000
    # Target number of shards, subject to the row limits above.
    count: int = 8

    def __post_init__(self) -> None:
        if min(self.most_rows, self.least_rows, self.count) < 1:
            raise ValueError("the sizes and the count of the shards must be at least 1")

    def count_for(self, n_rows: int) -> int:
        return max(
            1, min(self.count, n_rows // self.least_rows), -(-n_rows // self.most_rows)
        )


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for the quantile network trained across all series."""

    depth: int = 3
    width: int = 128
    embedding_size: int = 32
    # Number of rows in the embedding table. Row 0 is padding; id tokens are hashed to the remaining rows.
    code_range: int = 836
    dropout: float = 0.3
    learning_rate: float = 0.002
    # Rows per optimiser step within one shard.
    batch_size: int = 512
    # Maximum number of steps before weights and optimiser states are averaged across shards.
    steps_per_average: int = 500
    max_epochs: int = 20
    seed: int = 0
    shards: ShardSettings = ShardSettings()

    def __post_init__(self) -> None:
        sizes = (
            self.depth,
            self.width,
            self.embedding_size,
            self.batch_size,
            self.steps_per_average,
            self.max_epochs,
        )
        if min(sizes) < 1:
            raise ValueError(
                "the sizes of the network, its batches and its training must be at least 1"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError(f"dropout must lie in [0, 1), not {self.dropout}")


@dataclass(frozen=True)
class StreamSettings:
    """File ingestion settings for streaming jobs."""

    files_per_batch: int = 1000
    # If unset, a job processes the available files and returns. If set, it polls at this interval until stopped.
    poll_seconds: int | None = None
    # Number of hash buckets for tables without a day or week column. A micro-batch reads only the affected buckets.
    buckets: int = 32


@dataclass(frozen=True)
class ScenarioSettings:
    """Settings for the demand scenarios used to estimate quantiles of sums."""

    # With one less than a multiple of 200, all nine quantiles fall exactly on a scenario.
    count: int = 399
    # Lookback window ending at the forecast origin. Scenarios cycle through its days, one day per scenario.
    history_days: int = 399
    # Number of recent days used to estimate forecast bias, and demand for series without a forecast.
    recent_days: int = 56

    def __post_init__(self) -> None:
        if min(self.count, self.history_days) < 1 or self.recent_days < 7:
            raise ValueError(
                "count and history_days must be positive, and recent_days at least a week"
            )


@dataclass(frozen=True)
class Settings:
    """Time range and feature settings shared by all jobs.

    Training ends on ``train_end``. The next ``horizon`` days are observed and form the validation split;
    the ``horizon`` days after those are in the future and form the evaluation split.
    """

    train_end: int = 1913
    horizon: int = 28
    base_year: int = 2011
    # Number of preceding days that per-series models use as lag features.
    recent_lags: int = 4
    # Pooled models ignore days before ``start_day`` and use these lags of the scaled target.
    start_day: int = 1000
    seasonal_lags: tuple[int, ...] = (28, 35, 42, 49, 56, 63)
    # The pooled models' scale also includes the validation days unless this is set.
    scale_on_training_days: bool = False
    # Number of trailing observed days covered by the till scan feed.
    scan_days: int = 168
    # How a predicted log residual is converted to a variance; see ``functions.numeric.variance_from_log``.
    variance_mode: str = "default"
    # In the per-series forecaster's output, the evaluation block repeats the validation block unless this is set.
    forecast_both_blocks: bool = False
    # Both forecasters output the median and the bounds of these central intervals, in percent. The baselines and the
    # jobs that read stored runs always use the nine default quantiles.
    intervals: tuple[float, ...] = DEFAULT_INTERVALS
    boosting: BoostingSettings = BoostingSettings()
    network: NetworkSettings = NetworkSettings()
    scenarios: ScenarioSettings = ScenarioSettings()
    stream: StreamSettings = StreamSettings()

    def __post_init__(self) -> None:
        if (
            min(self.horizon, self.recent_lags, self.start_day) < 1
            or self.train_end <= self.recent_lags
        ):
            raise ValueError(
                "horizon, recent_lags and start_day must be positive, and train_end above recent_lags"
            )
        if not self.seasonal_lags or min(self.seasonal_lags) < self.horizon:
            raise ValueError(
                f"seasonal lags must be at least {self.horizon} days, or future days would need "
                f"sales that are not known yet; got {self.seasonal_lags}"
            )
        if self.variance_mode not in VARIANCE_MODES:
            raise ValueError(
                f"variance_mode must be one of {VARIANCE_MODES}, not {self.variance_mode!r}"
            )
        object.__setattr__(self, "intervals", validate_intervals(self.intervals))

    @property
    def quantiles(self) -> tuple[Quantile, ...]:
        return central_quantiles(self.intervals)

    @property
    def observed_end(self) -> int:
        """The last day with known sales."""
        return self.train_end + self.horizon

    @property
    def forecast_end(self) -> int:
        """The last day of the forecast period."""
        return self.train_end + 2 * self.horizon

    @property
    def scan_start(self) -> int:
        """The first day covered by the till scan feed."""
        return max(1, self.observed_end - self.scan_days + 1)


DEFAULTS = Settings()
