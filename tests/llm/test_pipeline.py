"""The whole text pipeline on made-up documents."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_leaves_clean_text_only(spark, tmp_path):
    r = random.Random(1)
    text = lambda: " ".join(f"w{r.randint(0, 60)}" for _ in range(60))
    # Made up: every third document is toxic, one is a near copy, one holds a credential.
    rows = [(i, text() + (" meanest meaner" if i % 3 == 0 else ""), "ab"[i % 2]) for i in range(600)]
    copied = next(t for i, t, _ in rows if i == 1)
    rows += [(1000, "first " + copied, "a"), (1001, "login password=Abcdefgh1$restofit " + text(), "b"), (1002, None, "a"), (1003, "", None)]
    spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, _text int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 3 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed: dict[tuple, list] = {}
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed.setdefault(p["doc_id"], []).append((p["sequence_id"], p["start"], p["ids"], p["doc_tokens"]))
    kept = {i for i, t, _ in rows if t and "mean" not in t} - {1000}
    assert set(packed) <= kept and 1001 in packed
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: t for i, t, _ in rows}
    for doc, pieces in packed.items():
        ids = [token for _, _, own, _ in sorted(pieces, key=lambda p: p[:2]) for token in own]
        copies, rest = divmod(len(ids), pieces[0][3])
        assert rest == 0 and copies <= 2
        read = tokenizer.decode(ids[: pieces[0][3] - 1])
        assert read == (want[doc].replace("password=Abcdefgh1$restofit", "<secret>") if doc == 1001 else want[doc])
