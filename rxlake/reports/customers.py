"""Purchase and prescription summary per customer."""

from datetime import date

from pyspark.sql import DataFrame

from rxlake.operators.frames import summarize


def customer_summary(
    customers: DataFrame, invoices: DataFrame, prescriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's age, purchase count, lifetime value and prescription count.

    The purchase count includes invoices of any status; lifetime value sums each completed invoice once.
    """
    purchase_stats = summarize(
        invoices,
        ["customer_id"],
        purchases="count(*)",
        lifetime_value="sum(total_amount_payable) FILTER (WHERE status = 'completed')",
        first_purchase_date="min(sale_timestamp)",
        last_purchase_date="max(sale_timestamp)",
    )
    prescription_counts = summarize(
        prescriptions, ["customer_id"], prescriptions="count(*)"
    )
    is_before_birthday = f"month(date_of_birth) * 100 + day(date_of_birth) > {as_of.month * 100 + as_of.day}"
    age_expr = f"{as_of.year} - year(date_of_birth) - int({is_before_birthday})"
    profiles = customers.join(purchase_stats, "customer_id", "left").join(
        prescription_counts, "customer_id", "left"
    )
    return profiles.selectExpr(
        "customer_id",
        "full_name",
        "phone",
        "email",
        "date_of_birth",
        f"IF(date_of_birth <= DATE '{as_of}', {age_expr}, NULL) AS age_years",
        "government_id IS NOT NULL AS id_verified",
        "coalesce(purchases, 0) AS total_purchases",
        "lifetime_value",
        "first_purchase_date",
        "last_purchase_date",
        "coalesce(prescriptions, 0) AS total_prescriptions",
    )
