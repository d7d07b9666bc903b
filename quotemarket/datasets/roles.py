"""Column roles and the ``Dataset`` class, which pairs them with a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame

from quotemarket.functions.columns import column, quoted
from quotemarket.operators.cleaning import sanitize_names, target_columns


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column in a dataset.

    ``key`` identifies a quote. ``info`` columns are descriptive metadata, ``on_top`` columns select loading factors,
    ``model`` columns are features, and ``targets`` are the columns to predict. ``owners`` maps each target-specific
    column, such as a tariff bracket, to its target.
    """

    key: str
    info: Sequence[str] = ()
    on_top: Sequence[str] = ()
    model: Sequence[str] = ()
    targets: Sequence[str] = ()
    owners: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(
                [self.key, *self.info, *self.on_top, *self.model, *self.targets]
            )
        )

    def renamed(self, mapping: Mapping[str, str]) -> Self:
        groups = (
            [mapping[name] for name in group]
            for group in (self.info, self.on_top, self.model, self.targets)
        )
        owners = {
            mapping[name]: mapping.get(target, target)
            for name, target in self.owners.items()
        }
        return type(self)(mapping[self.key], *groups, owners)

    def for_target(self, target: str) -> Self:
        """Return the roles without other targets and their columns. A log target uses its base price's columns."""
        if target not in self.targets:
            raise ValueError(f"{target!r} is not a target of this dataset")

        def filter_for_target(columns: Sequence[str]) -> list[str]:
            return [
                name
                for name in columns
                if self.owners.get(name, target)
                in (target, target.removeprefix("log_"))
            ]

        info_cols = filter_for_target(self.info)
        feature_cols = filter_for_target(self.model)
        owners = {
            name: owner
            for name, owner in self.owners.items()
            if name in {*info_cols, *feature_cols}
        }
        return replace(
            self, info=info_cols, model=feature_cols, targets=[target], owners=owners
        )


@dataclass(frozen=True)
class Dataset:
    """Processed quotes and their column roles. ``notes`` holds processing metadata that is saved in the registry."""

    rows: DataFrame
    roles: ColumnRoles
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        info: Sequence[str] = (),
        on_top: Sequence[str] = (),
        owners: Mapping[str, str] | None = None,
        targets: Sequence[str] | None = None,
    ) -> Self:
        """Assign roles and sanitise column names. Prices are the default targets; unassigned columns are features."""
        columns = df.columns
        info, on_top = (
            [name for name in group if name in columns] for group in (info, on_top)
        )
        targets = target_columns(columns) if targets is None else targets
        feature_cols = [
            name for name in columns if name not in {key, *info, *on_top, *targets}
        ]
        renamed_df = sanitize_names(df)
        roles = ColumnRoles(
            key, info, on_top, feature_cols, targets, owners or {}
        ).renamed(dict(zip(columns, renamed_df.columns)))
        return cls(renamed_df.select(*map(quoted, roles.columns)), roles)

    def load_features(self, target: str, drop_null: bool = True) -> Self:
        """Select the columns needed to model ``target``, by default dropping rows where it is null."""
        roles = self.roles.for_target(target)
        df = self.rows.select(*map(quoted, roles.columns))
        return replace(
            self,
            rows=df.where(column(target).isNotNull()) if drop_null else df,
            roles=roles,
        )
