"""Intermediate tables in the shared checkpoint folder."""

from fleetcube.scratch import saved, shared_path

__all__ = ["saved", "shared_path"]
