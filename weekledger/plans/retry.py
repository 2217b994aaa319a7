"""Retry failed pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retry(
    stage_name: str, run_stage: Callable[[], Result], max_retries: int = 1
) -> Result:
    """Run an idempotent stage with retries. The final failure is raised so that downstream stages do not start."""
    for _ in range(max_retries):
        try:
            return run_stage()
        except Exception:
            log.warning("stage %s failed and is run again", stage_name, exc_info=True)
    return run_stage()
