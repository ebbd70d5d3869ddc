import pickletools

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch) -> None:
    """Fail if a serialized task needs to import metaferry.

    Local workers can import it from the working directory, but cluster executors may not have it.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task) -> bytes:
        # Pickle protocol 3 records every required import as a GLOBAL opcode.
        for opcode, arg, _ in pickletools.genops(cloudpickle.dumps(task, protocol=3)):
            assert opcode.name != "GLOBAL" or not arg.startswith("metaferry"), arg
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
