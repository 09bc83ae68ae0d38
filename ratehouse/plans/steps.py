"""Multi-step jobs that checkpoint their progress and resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_at(job_name: str, clock: datetime) -> IdempotencyKey:
    """Build the idempotency key for a run from its job name and timestamp."""
    return IdempotencyKey(
        job_name, clock.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    )


def run_steps(
    warehouse: Warehouse,
    run_key: IdempotencyKey,
    steps: Mapping[str, Callable[[], object]],
) -> list[str]:
    """Execute this run's pending steps in order and return their names.

    A completion marker is written only after a step finishes, so steps may be rerun and must be idempotent.
    """
    fs = HadoopFileSystem(warehouse.spark)
    checkpoint_dir = warehouse.progress_path(f"{run_key.writer}/{run_key.work}")
    pending_steps = [
        name for name in steps if not fs.exists(f"{checkpoint_dir}/{name}")
    ]
    for name in pending_steps:
        logger.info("%s %s: %s", *run_key, name)
        steps[name]()
        fs.create_text(f"{checkpoint_dir}/{name}", "done\n")
    return pending_steps
