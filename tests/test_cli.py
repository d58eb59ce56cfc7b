import pytest

from sporeprint.cli import JOBS, build_parser, job_options

PARSER = build_parser()


def parse_job_options(job_name, *cli_args):
    required_args = (
        ["--output-dir", "out"]
        if "output_dir" in JOBS[job_name].__code__.co_varnames
        else []
    )
    options = job_options(
        JOBS[job_name], PARSER.parse_args([job_name, *required_args, *cli_args])
    )
    return {key: value for key, value in options.items() if key != "output_dir"}


@pytest.mark.parametrize("name", JOBS)
def test_cli_uses_job_defaults_and_prints_help(name, capsys):
    assert parse_job_options(name) == (JOBS[name].__kwdefaults__ or {})
    with pytest.raises(SystemExit):
        PARSER.parse_args([name, "--help"])
    assert "--data" in capsys.readouterr().out
