import pytest
from shelfcast.cli import main
from shelfcast.sources.tables import Table


def test_prints_and_saves_report(spark, shop_dir, out, capsys):
    main(
        [
            "state_price_matrix",
            shop_dir,
            "--output",
            out,
            "--set",
            "states=('NO', 'SU')",
        ]
    )
    assert "price_su" in capsys.readouterr().out
    assert Table(spark, f"{out}/state_price_matrix").read().count() > 0


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [
        ("tres=1", "neither an option"),
        ("horizon=99", "at least 99"),
        ("horizon=7", "lacks"),
    ],
)
def test_invalid_options_exit_with_error_message(
    spark, shop_dir, capsys, assignment, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main(["hierarchy_rollup", shop_dir, "--set", assignment])
    assert exc_info.value.code and complaint in capsys.readouterr().err
