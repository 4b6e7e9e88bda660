"""Project definitions: named SQL models, data tests and snapshots over loaded tables.

SQL references upstream nodes as ``{{ ref('name') }}``. No other templating is supported.
"""

import re
import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Self

from pyspark.sql import DataFrame

from lakeweir.operators import quality
from lakeweir.operators.history import Tracking
from lakeweir.operators.quality import Rule

_REF_PATTERN = re.compile(r"\{\{\s*ref\(\s*['\"](\w+)['\"]\s*\)\s*\}\}")
_CHECKS = {
    "not_null": quality.NotNull,
    "unique": quality.Unique,
    "accepted_values": quality.AcceptedValues,
    "in_range": quality.InRange,
    "relationship": quality.Relationship,
}


class ProjectError(ValueError):
    """Raised for an invalid project, such as one with a duplicate name, an unknown reference or a dependency cycle."""


def resolve_refs(sql: str, resolver: Callable[[str], str]) -> str:
    """Replace each ``ref`` in the SQL text with ``resolver(name)``."""
    return _REF_PATTERN.sub(lambda match: resolver(match[1]), sql)


@dataclass(frozen=True)
class Model:
    """A query that is built as a view or, if ``inline``, expanded as a subquery in downstream nodes.

    A ``cached`` view is computed once per build and persisted to executor disk for all models and tests that read it.
    It should use subqueries instead of ``WITH``, because Spark assigns new CTE ids in each query that reads the view.
    """

    name: str
    sql: str
    inline: bool = False
    cached: bool = False

    def over(self, **inputs: DataFrame) -> DataFrame:
        """Evaluate the model with the given DataFrames substituted for its upstream nodes."""
        parts = _REF_PATTERN.split(self.sql)
        parts[0::2] = [
            text.replace("{", "{{").replace("}", "}}") for text in parts[0::2]
        ]
        parts[1::2] = [f"{{{name}}}" for name in parts[1::2]]
        return next(iter(inputs.values())).sparkSession.sql("".join(parts), **inputs)


@dataclass(frozen=True)
class Snapshot:
    """A persisted SCD Type 2 history of another node's rows."""

    name: str
    source: str
    tracking: Tracking


@dataclass(frozen=True)
class Project:
    """A DAG of nodes, which may be declared in any order. ``sources`` are tables loaded into the catalog."""

    sources: Sequence[str]
    models: Sequence[Model] = ()
    snapshots: Sequence[Snapshot] = ()
    rules: Sequence[Rule] = ()

    def __post_init__(self) -> None:
        name_counts = Counter(
            [
                *self.sources,
                *[node.name for node in (*self.models, *self.snapshots, *self.rules)],
            ]
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ProjectError(f"declared more than once: {', '.join(duplicates)}")
        valid_refs = {
            *self.sources,
            *[node.name for node in (*self.models, *self.snapshots)],
        }
        for name, inputs in self._inputs().items():
            if unknown := sorted(inputs - valid_refs):
                raise ProjectError(f"{name} reads unknown nodes: {', '.join(unknown)}")
        self.build_order()

    @classmethod
    def from_folder(cls, folder: Traversable) -> Self:
        """Read a folder with one ``<model>.sql`` per model and a ``project.toml`` that declares the rest."""
        config = tomllib.loads((folder / "project.toml").read_text("utf-8"))
        queries = {
            file.name[:-4]: file.read_text("utf-8")
            for file in folder.iterdir()
            if file.name.endswith(".sql")
        }
        inline = config.get("inline", ())
        cached = config.get("cached", ())
        return cls(
            sources=config["sources"],
            models=[
                Model(name, queries[name], name in inline, name in cached)
                for name in sorted(queries)
            ],
            snapshots=[
                _build_snapshot(name, **options)
                for name, options in config.get("snapshots", {}).items()
            ],
            rules=[
                _build_rule(name, **options)
                for name, options in config.get("tests", {}).items()
            ],
        )

    def node(self, name: str) -> Model | Snapshot:
        return {node.name: node for node in (*self.models, *self.snapshots)}[name]

    def build_order(self) -> list[Model | Snapshot]:
        """Return the models and snapshots in topological order."""
        nodes = {node.name: node for node in (*self.models, *self.snapshots)}
        try:
            return [
                nodes[name]
                for name in TopologicalSorter(self._inputs()).static_order()
                if name in nodes
            ]
        except CycleError as error:
            raise ProjectError(
                f"nodes read each other in a cycle: {' -> '.join(error.args[1])}"
            ) from error

    def select(self, *names: str) -> Self:
        """Return a project with only the named nodes and their upstream dependencies."""
        inputs = self._inputs()
        selected = set()
        unvisited = list(names)
        while unvisited:
            selected.add(name := unvisited.pop())
            unvisited.extend(inputs[name] - selected)
        return self._keep(selected)

    def fed_by(self, sources: Iterable[str]) -> Self:
        """Return a project with only the nodes that can be built from the given sources."""
        inputs, available = self._inputs(), set(sources)
        for node in (*self.build_order(), *self.rules):
            if inputs[node.name] <= available:
                available.add(node.name)
        return self._keep(available)

    def _keep(self, names: set[str]) -> Self:
        return replace(
            self,
            sources=[name for name in self.sources if name in names],
            models=[model for model in self.models if model.name in names],
            snapshots=[
                snapshot for snapshot in self.snapshots if snapshot.name in names
            ],
            rules=[rule for rule in self.rules if rule.name in names],
        )

    def _inputs(self) -> dict[str, set[str]]:
        return {
            **{source: set() for source in self.sources},
            **{
                model.name: set(_REF_PATTERN.findall(model.sql))
                for model in self.models
            },
            **{snapshot.name: {snapshot.source} for snapshot in self.snapshots},
            **{rule.name: rule.inputs() for rule in self.rules},
        }


def sales_project() -> Project:
    """Load the bundled models, tests and snapshot over ``transaction_rows`` and ``batch_rows``."""
    return Project.from_folder(files("lakeweir.models") / "sales")


def _build_snapshot(name: str, source: str, **options: object) -> Snapshot:
    return Snapshot(name, source, Tracking(**options))


def _build_rule(name: str, check: str, **options: object) -> Rule:
    if check not in _CHECKS:
        raise ProjectError(
            f"{name} asks for the check {check!r}; there are: {', '.join(_CHECKS)}"
        )
    return _CHECKS[check](name, **options)
