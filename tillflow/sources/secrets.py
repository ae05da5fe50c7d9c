"""On-demand secret lookup, which keeps credentials out of arguments and configuration."""

from pyspark.sql import SparkSession

from tillflow.sources.files import HadoopFileSystem

SECRET_FOLDER_SETTING = "spark.tillflow.secretFolder"


def read_secret(spark: SparkSession, name: str) -> str:
    """Return the value of the secret ``name``.

    If ``spark.tillflow.secretFolder`` points to a mounted secret volume, read the file with that name.
    Otherwise, use the Hadoop credential providers in ``hadoop.security.credential.provider.path``.
    """
    if secret_dir := spark.conf.get(SECRET_FOLDER_SETTING, None):
        fs = HadoopFileSystem(spark, secret_dir)
        path = f"{secret_dir}/{name}"
        if not fs.exists(path):
            raise LookupError(f"there is no secret {name!r} in {secret_dir}")
        return fs.read_text(path).rstrip("\r\n")
    secret_chars = (
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getPasswordFromCredentialProviders(name)
    )
    if secret_chars is None:
        raise LookupError(
            f"no Hadoop credential store holds {name!r}, and {SECRET_FOLDER_SETTING} is not set"
        )
    return "".join(secret_chars)
