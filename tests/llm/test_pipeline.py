"""All stages of the corpus pipeline on small made-up documents."""

import os
import random

from corpus_pipeline import STAGES, run


def test_stages_remove_what_they_should_and_keep_the_rest(spark, scratch):
    r = random.Random(9)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 7))) for _ in range(500)]
    texts = [" ".join(r.choices(words, k=60)) for _ in range(300)]
    toxic = set(range(0, 300, 5))
    for k in toxic:
        texts[k] += " you bozohead"  # made up for this test
    copies = {300: texts[1] + "\n", 301: texts[2].replace(" ", "  "), 302: texts[3] + " more", 303: texts[4] + " words"}
    texts += [*copies.values(), None, "", "short"]
    docs = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = []
    for name, stage in STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == [c.split()[0] for c in schema.split(", ")]
        ids.append({row["doc_id"] for row in kept.collect()})
    clean = set(range(307)) - toxic
    assert len(ids[0] & toxic) <= 3 and len(clean - ids[0]) == 0
    # Of copies the longest text stays; null and empty texts are copies of each other.
    assert ids[1] & {1, 2, 300, 301} == {300, 301} and len(ids[1] & {304, 305}) == 1
    assert ids[2] & {3, 4, 302, 303} == {3, 4}
    assert ids[2] - toxic == clean - {1, 2, 302, 303, 305}

    tokens = run(spark, scratch)
    assert tokens.where("size(token_ids) > 0").count() > 200 and os.path.isdir(f"{scratch}/documents.parquet")
