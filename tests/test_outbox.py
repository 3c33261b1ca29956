"""Admin mails: one per submission and per applied removal batch."""

from partsflow.operators import outbox


def test_no_recipients_means_no_mail(spark):
    # Made-up accounts for the test: the only admin has no address.
    users = spark.createDataFrame([(1, "boss", "admin", "", True), (2, "v", "viewer", "v@example.com", True)],
                                  "id BIGINT, username STRING, role STRING, email STRING, is_active BOOLEAN")
    lines = spark.createDataFrame([(5, 1, "v", 3, "Bolt", 2, "Maintenance", None, "D-1", "2025-01-01 10:00:00")],
                                  "submit_seq BIGINT, line_no INT, username STRING, product_id BIGINT, "
                                  "product_name STRING, quantity INT, reason STRING, sub_reason STRING, "
                                  "drone_number STRING, requested_at STRING")
    assert outbox.submission_digests(lines, users).count() == 0
