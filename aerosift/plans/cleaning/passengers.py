"""Clean passengers: keep the first row per id if its age and birth date pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerosift.functions.cells import parse_date, as_number
from aerosift.model import MAX_AGE, PASSENGERS
from aerosift.operators.dedup import deduplicate_keep_first
from aerosift.operators.rules import Correction, ValidationRule, apply_rules
from aerosift.plans.cleaning.base import Cleaner


class PassengerCleaner(Cleaner):
    """Cleans passengers. Malformed contact details are kept; validation counts them."""

    entity = PASSENGERS
    columns = (
        "passenger_id",
        "first_name",
        "last_name",
        "try_cast(years AS int) AS age",
        "gender",
        "lower(email) AS email",
        "phone",
        "aadhaar_id",
        "born_on AS date_of_birth",
    )
    rules = (
        ValidationRule(
            "invalid_or_duplicate_passenger_id",
            "passenger_id IS NULL OR is_repeat",
            "the row has no passenger id, or an earlier row has it",
        ),
        ValidationRule(
            "invalid_age",
            f"years IS NULL OR years < 0 OR years > {MAX_AGE}",
            f"the age is no number from 0 to {MAX_AGE}",
        ),
        ValidationRule(
            "invalid_date_of_birth",
            "date_of_birth IS NOT NULL AND born_on IS NULL",
            "the birth date cannot be read",
        ),
    )
    corrections = (
        Correction(
            rule="'PASSENGER_EMAIL_CASE'",
            action="normalize",
            applies_when="issue_category IS NULL AND email != lower(email)",
            before="email",
            after="lower(email)",
            reason="email addresses are stored in lower case",
        ),
    )

    def accepted(self) -> DataFrame:
        deduplicated = deduplicate_keep_first(
            self._typed(), self.keys, "row_id", self._repeated_keys
        )
        valid_df = self._judged(deduplicated).filter("issue_category IS NULL")
        return valid_df.selectExpr(*self._lineage(), *self.columns)

    def verdicts(self) -> DataFrame:
        return self._judged(self._with_repeats(self._typed()))

    def _typed(self) -> DataFrame:
        birth_date = parse_date("date_of_birth", self.options.date_formats)
        return self.rows.withColumns({"years": as_number("age"), "born_on": birth_date})

    def _judged(self, df: DataFrame) -> DataFrame:
        return apply_rules(self._after_earlier(df), self.rules)
