"""Numbers of files follow the bytes of the input."""


def test_files_for_month(spark, tmp_path):
    from tripmart.sources.csv import files_for
    folder = tmp_path / "month"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"x" * 1000)
    assert files_for(spark, str(folder)) == 1
    assert files_for(spark, str(folder), target_bytes=100) == 40
