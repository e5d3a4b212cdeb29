"""Parse the free-text ``skills_replace`` and ``except_codes`` columns of skill requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    lit,
    split,
    transform,
    upper,
    when,
)

from turfworks.crm.territories import LOCATION_SKILLS, SkillCatalogue

# The selector for all skills, and the code that requests a manager change instead of a skill change.
ALL_SKILLS_SELECTOR = "ALL"
MANAGER_CODE = 10

_NUMBER_LIST_PATTERN = r"\A *+[0-9]++ *+(?:, *+[0-9]++ *+)*+\z"


def expand_selectors(
    requests: DataFrame, catalogue: SkillCatalogue = SkillCatalogue()
) -> DataFrame:
    """Add ``selector_kind`` ('skills', 'manager' or 'invalid') and ``skill_codes`` in ascending order.

    ``except_codes`` applies only to the 'ALL' selector and is ignored unless it is a list of numbers.
    """
    valid_codes = lit(sorted(catalogue.selector_codes - {MANAGER_CODE}))
    empty = array().cast("array<int>")
    requested_codes = _parse_number_list(col("skills_replace"))
    selects_all = upper("skills_replace") == ALL_SKILLS_SELECTOR
    is_valid_skill_list = array_except(requested_codes, valid_codes) == empty
    selector_kind = (
        when(selects_all | is_valid_skill_list, "skills")
        .when(requested_codes == lit([MANAGER_CODE]), "manager")
        .otherwise("invalid")
    )
    selected_codes = (
        when(
            selects_all,
            array_except(
                valid_codes, coalesce(_parse_number_list(col("except_codes")), empty)
            ),
        )
        .when(is_valid_skill_list, array_intersect(valid_codes, requested_codes))
        .otherwise(empty)
    )
    return requests.withColumns(
        {
            "selector_kind": selector_kind,
            "skill_codes": catalogue.selected_by(selected_codes),
        }
    )


def triggers_realignment() -> Column:
    """Return whether ``skill_codes`` contains a skill that determines location ownership."""
    return arrays_overlap("skill_codes", lit(LOCATION_SKILLS))


def _parse_number_list(column: Column) -> Column:
    """Parse a comma-separated list of integers, returning null if malformed. Elements that overflow become null."""
    numbers = transform(split(column, ","), lambda token: token.try_cast("int"))
    return when(column.rlike(_NUMBER_LIST_PATTERN), numbers)
