"""Configuration files bundled with the library."""

import json
from importlib import resources
from pathlib import Path
from typing import Any


def read_config(name: str, path: str | None = None) -> Any:
    """Load a JSON config from the local ``path``, or the bundled config ``name`` if no path is given."""
    config_file = Path(path) if path else resources.files(__name__) / f"{name}.json"
    return json.loads(config_file.read_text(encoding="utf-8"))
