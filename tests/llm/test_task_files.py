import pytest

from tarmac.llm.kernels.files import create_file, open_file


def test_create_file_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/part-0"
    with pytest.raises(OSError, match="lost"), create_file(uri) as file:
        file.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.glob("[!.]*"))

    for _ in range(2):
        with create_file(uri) as file:
            file.write(b"whole")
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["part-0"]
    with open_file(uri) as file:
        assert file.read_at(3, 2) == b"ole"
