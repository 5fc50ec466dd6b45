"""Environment settings that isolate the outputs of development, test and production runs."""

import json
import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.errors import SettingsError
from tillhouse.sources.files import Folder

ENVIRONMENT_VARIABLE = "TILLHOUSE_ENV"
DEFAULT_ENVIRONMENT = "dev"
LOG_LEVELS = {"dev": logging.INFO, "test": logging.DEBUG, "prod": logging.WARNING}

# Outputs that require a location in the config file.
OUTPUTS = ("cleaned", "quarantine", "staging", "warehouse", "export", "report")
# Maps each secondary output to the parent output it is nested under when using a config file.
_PARENT_OUTPUTS = {
    "landing": "cleaned",
    "drill": "cleaned",
    "exploration": "cleaned",
    "audit": "warehouse",
    "verification": "warehouse",
    "dashboard": "report",
}


@dataclass(frozen=True)
class Environment:
    """Storage locations for a named environment, where each stage writes its outputs and reads upstream ones."""

    name: str
    locations: Mapping[str, str]

    @classmethod
    def select(cls, root: str, name: str | None = None) -> "Environment":
        """Create an environment rooted at ``root/name``. The name defaults to ``TILLHOUSE_ENV``, then ``dev``."""
        name = _validate_name(
            name or os.environ.get(ENVIRONMENT_VARIABLE) or DEFAULT_ENVIRONMENT,
            LOG_LEVELS,
        )
        if not root:
            raise SettingsError("An environment needs a root folder")
        folders = {output: output for output in (*OUTPUTS, *_PARENT_OUTPUTS)}
        folders.update(cleaned="ingestion", quarantine="ingestion")
        return cls(
            name,
            {
                output: f"{root.rstrip('/')}/{name}/{folder}"
                for output, folder in folders.items()
            },
        )

    @classmethod
    def configured(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> "Environment":
        """Load an environment's output locations from the ``environments`` section of a JSON config file.

        The name defaults to the file's ``default_environment``. Locations may use different
        storage systems, but none may be nested inside another, even across environments.
        """
        config = _read_config(spark, path)
        environments = config["environments"]
        name = _validate_name(
            name or config.get("default_environment", DEFAULT_ENVIRONMENT), environments
        )
        locations = {
            (environment, output): location
            for environment, env_config in environments.items()
            for output, location in env_config.items()
            if output in OUTPUTS and isinstance(location, str) and location.strip()
        }
        if missing := [output for output in OUTPUTS if (name, output) not in locations]:
            raise SettingsError(
                f"{path} gives the environment {name!r} no location for: {', '.join(missing)}"
            )
        folders = {
            key: Folder(spark, location).path.rstrip("/")
            for key, location in locations.items()
        }
        for inner, outer in permutations(folders, 2):
            if f"{folders[inner]}/".startswith(f"{folders[outer]}/"):
                raise SettingsError(
                    f"In {path}, the location {'.'.join(inner)} lies within {'.'.join(outer)}"
                )
        primary = {output: folders[name, output] for output in OUTPUTS}
        return cls(
            name,
            primary
            | {
                output: f"{primary[parent]}/{output}"
                for output, parent in _PARENT_OUTPUTS.items()
            },
        )

    @property
    def log_level(self) -> int:
        return LOG_LEVELS[self.name]

    def folder(self, output: str) -> str:
        """Return the directory for an output, such as ``staging`` or ``warehouse``."""
        return self.locations[output]


def _validate_name(name: str, available: Mapping[str, Any]) -> str:
    valid_names = [
        environment for environment in LOG_LEVELS if environment in available
    ]
    if name not in valid_names:
        raise SettingsError(
            f"Unknown environment {name!r}; choose from {', '.join(valid_names)}"
        )
    return name


def _read_config(spark: SparkSession, path: str) -> dict[str, Any]:
    config_file = Folder(spark, path)
    if not config_file.exists():
        raise SettingsError(f"The configuration {path} does not exist")
    try:
        config = config_file.read_json("")
    except json.JSONDecodeError as error:
        raise SettingsError(
            f"The configuration {path} is not valid JSON: {error}"
        ) from error
    match config:
        case {"environments": dict(environments)} if all(
            isinstance(env_config, dict) for env_config in environments.values()
        ):
            return config
    raise SettingsError(
        f"The configuration {path} must list the locations of each of its environments"
    )
