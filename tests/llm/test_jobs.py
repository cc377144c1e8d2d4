"""Columns that the jobs derive from the operators' results."""

import hashlib
import uuid

from cachelens.llm import jobs
from cachelens.session import shared_dir


def test_personal_data_is_counted_by_kind(spark):
    root = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    # addresses and numbers made up for the test
    rows = [(1, "a@b.org, 10.0.0.1 and c@d.org"), (2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    one, two = sorted(jobs.personal_data_spans(spark, root).collect())
    spans = "email:0:7,ip:9:17,email:22:29"
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone, one.spans) == (2, 1, 0, 0, spans)
    assert one.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (two.n_email, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
