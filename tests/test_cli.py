from loanlens.cli import build_parser, run
from tests.support import sample_dir


def test_run_saves_result_table(spark, outputs):
    args = build_parser().parse_args(
        ["limited_scan", sample_dir("sf0.001"), outputs.folder, "--row-limit", "7"]
    )
    run(spark, args)
    assert outputs.table("results/limited_scan").read().count() == 7
