"""Specifications for the twenty result tables, covering three measures at seven grains."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from workhorizon.plans.forecast import measures
from workhorizon.plans.forecast.facts import CODE_LISTS


@dataclass(frozen=True)
class FilterLink:
    """A group of tables that are filtered together on shared key columns."""

    group: str
    key: tuple[str, ...]

    def properties(self) -> dict[str, str]:
        """Serialize the link as table properties."""
        return {"link_group": self.group, "link_key": ",".join(self.key)}


REGION_LINK = FilterLink("region1", ("area",))
DRILLDOWN_LINK = FilterLink("drilldown", ("area", "broad", "teer"))
INDUSTRY_LINK = FilterLink("region_jo_ind", ("area",))


@dataclass(frozen=True)
class ResultSpec:
    """Specification of one result, including its saved table name, workbook tab and chart type.

    ``measure`` is applied to the fact table of the first entry in ``inputs``: directly if
    ``grain`` is None, otherwise after aggregating by area and grain. ``order`` is the chart sort
    order within an area, stored as ``position``. ``order`` and ``columns`` are space-separated
    lists of column names.
    """

    name: str
    saved_as: str
    tab: str
    chart: str
    link: FilterLink
    inputs: tuple[str, ...]
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    order: str
    columns: str
    grain: tuple[str, ...] | None = None

    @property
    def sheet(self) -> str:
        return self.inputs[0]


@dataclass(frozen=True)
class Grouping:
    """An aggregation of ``subject`` by the ``classes`` columns, shown in the ``label`` column."""

    name: str
    subject: str
    lookups: tuple[str, ...]
    classes: tuple[str, ...]
    label: str
    link: FilterLink = REGION_LINK
    ordered_first_by: str = ""
    shows_year: bool = False

    def results(
        self, openings_table: str, employment_table: str, growth_table: str
    ) -> list[ResultSpec]:
        """Build the openings, employment and growth specs with the given saved table names."""
        leading_sort_key = self.ordered_first_by
        tiebreaker = self.classes[0]
        year_column = "year" if self.shows_year else ""
        openings_spec = ResultSpec(
            name=f"openings_by_{self.name}",
            saved_as=openings_table,
            tab=f"job_openings_{self.label}",
            chart="openings",
            link=self.link,
            inputs=(f"demand_{self.subject}", *self.lookups),
            measure=measures.openings,
            order=f"{leading_sort_key} job_openings {tiebreaker} component",
            columns=f"area {self.label} component value job_openings colour position",
            grain=self.classes,
        )
        employment_spec = ResultSpec(
            name=f"employment_by_{self.name}",
            saved_as=employment_table,
            tab=f"employment_{self.label}",
            chart="employment",
            link=self.link,
            inputs=(f"employment_{self.subject}", *self.lookups),
            measure=measures.employment,
            order=f"{leading_sort_key} value {tiebreaker}",
            columns=f"area {self.label} {year_column} value colour position",
            grain=self.classes,
        )
        growth_spec = replace(
            employment_spec,
            name=f"growth_by_{self.name}",
            saved_as=growth_table,
            tab=f"cagr_{self.label}",
            chart="growth",
            measure=measures.growth,
            columns=f"area {self.label} value colour position",
        )
        return [openings_spec, employment_spec, growth_spec]


BY_BROAD = Grouping(
    "broad", "occupation", ("noc_broad",), classes=("broad",), label="broad"
)
BY_TEER = Grouping("teer", "occupation", ("noc_teer",), classes=("teer",), label="teer")
BY_TWO_DIGITS = Grouping(
    "two_digit",
    "occupation",
    CODE_LISTS,
    classes=("broad", "teer"),
    label="two_digit",
    ordered_first_by="-teer",
    shows_year=True,
)
BY_SECTOR = Grouping(
    "sector",
    "industry",
    ("industry_mapping",),
    classes=("aggregate_industry",),
    label="aggregate_industry",
    link=INDUSTRY_LINK,
)

# Listed in workbook tab order.
RESULTS = (
    ResultSpec(
        name="openings_by_region",
        saved_as="jo_pie",
        tab="job_openings_pie",
        chart="openings_pie",
        link=REGION_LINK,
        inputs=("demand_occupation",),
        measure=measures.openings,
        order="component",
        columns="area component value job_openings colour position",
        grain=(),
    ),
    ResultSpec(
        name="employment_share",
        saved_as="emp_pie",
        tab="employment_pie",
        chart="employment_pie",
        link=REGION_LINK,
        inputs=("employment_occupation",),
        measure=measures.own_and_other,
        order="-slice",
        columns="area position label value colour",
        grain=(),
    ),
    *BY_BROAD.results("jo_broad", "emp_broad", "cagr_broad"),
    *BY_TEER.results("jo_teer", "emp_teer", "cagr_teer"),
    *BY_TWO_DIGITS.results("jo_two", "emp_two", "cagr_two"),
    ResultSpec(
        name="openings_by_occupation",
        saved_as="jo_occ",
        tab="job_openings_all",
        chart="openings",
        link=DRILLDOWN_LINK,
        inputs=("demand_occupation", *CODE_LISTS),
        measure=measures.openings,
        order="broad teer job_openings description noc component",
        columns="area noc description component broad teer value job_openings colour position",
    ),
    ResultSpec(
        name="employment_by_occupation",
        saved_as="emp_occ",
        tab="employment_all",
        chart="employment",
        link=DRILLDOWN_LINK,
        inputs=("employment_occupation", *CODE_LISTS),
        measure=measures.occupation_employment,
        order="broad teer value description noc",
        columns="area position noc description broad teer year value colour",
    ),
    ResultSpec(
        name="growth_by_occupation",
        saved_as="cagr_occ",
        tab="cagr_all",
        chart="growth",
        link=DRILLDOWN_LINK,
        inputs=("employment_occupation", *CODE_LISTS),
        measure=measures.occupation_growth,
        order="broad teer value description noc",
        columns="area noc description broad teer value colour position",
    ),
    *BY_SECTOR.results("jo_ind_agg", "emp_agg_ind", "cagr_agg_ind"),
    ResultSpec(
        name="top_industry_openings",
        saved_as="jo_ind",
        tab="job_openings_industry",
        chart="openings",
        link=INDUSTRY_LINK,
        inputs=("demand_industry", "industry_mapping"),
        measure=measures.top_openings,
        order="job_openings industry aggregate_industry source_industry component",
        columns="area position source_industry industry aggregate_industry component value "
        "job_openings colour",
    ),
    ResultSpec(
        name="top_industry_employment",
        saved_as="emp_ind",
        tab="employment_industry",
        chart="employment",
        link=INDUSTRY_LINK,
        inputs=("employment_industry", "industry_mapping"),
        measure=measures.top_employment,
        order="value industry aggregate_industry source_industry",
        columns="area position source_industry industry aggregate_industry year value colour",
    ),
    ResultSpec(
        name="top_industry_growth",
        saved_as="cagr_ind",
        tab="cagr_industry",
        chart="growth",
        link=INDUSTRY_LINK,
        inputs=("employment_industry", "industry_mapping"),
        measure=measures.top_growth,
        order="value industry source_industry",
        columns="area source_industry industry value colour position",
    ),
)
RESULTS_BY_NAME = {result.name: result for result in RESULTS}

# Candidate columns for a chart's bar labels, in priority order.
CATEGORY_COLUMNS = (
    "description",
    "industry",
    "aggregate_industry",
    "two_digit",
    "broad",
    "teer",
    "label",
)


def find_category_column(df: DataFrame) -> str | None:
    return next((name for name in CATEGORY_COLUMNS if name in df.columns), None)


def get_required_inputs(results: Iterable[ResultSpec]) -> list[str]:
    return list(dict.fromkeys(name for result in results for name in result.inputs))
