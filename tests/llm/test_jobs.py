import json
import os

from streetgauge import cli
from streetgauge.llm.__main__ import PARSER
from tests.llm.support import collect_by_doc_id, documents


def test_cli_jobs_run_end_to_end(spark, tmp_path):
    def run_cli(command: str):
        cli.main(command.format(tmp_path, vocabulary_path).split(), PARSER)

    texts = ["One  small text.", "Zwölf Wörter?"]
    vocabulary_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    documents(texts).write.parquet(f"{tmp_path}/raw")
    (tmp_path / "recipe.json").write_text(json.dumps({"share": 2, "max_epochs": 2}))
    run_cli("mix_sources {0}/raw {0}/recipe.json --output {0}/mixed")
    run_cli("encode {0}/mixed {1} --output {0}/ids")
    run_cli("write_shards {0}/ids {0}/shards --count 3")
    run_cli("decode {0}/shards {1} --output {0}/texts")
    assert collect_by_doc_id(spark.read.parquet(f"{tmp_path}/texts"), "text") == [
        texts[0],
        texts[0],
        texts[1],
        texts[1],
    ]
