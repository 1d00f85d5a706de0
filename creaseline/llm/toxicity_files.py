"""Save and load toxicity models, so that unlabelled corpora can be scored in separate jobs.

A saved model is a folder with a ``weights`` table and a small parameters file, written last.
"""

from dataclasses import asdict

from pyspark.sql import SparkSession

from creaseline.errors import ConfigurationError
from creaseline.llm.kneser_ney import LikelihoodRatioModel
from creaseline.llm.toxicity import CalibrationCurve, ToxicityModel
from creaseline.runtime.filesystem import Folder

MODEL_PARAMS_FILE = "model.json"


def save_model(model: ToxicityModel, path: str) -> None:
    """Save a model without collecting its weights. Fails if the folder already contains one."""
    weights = model.contrast.weights
    folder = Folder(weights.sparkSession, path)
    if folder.exists("weights"):
        raise ConfigurationError(f"{folder.path} already holds the weights of a model.")
    weights.write.parquet(f"{folder.path}/weights")
    params = {"per_word": model.contrast.per_word, "curve": asdict(model.curve)}
    folder.add_json(MODEL_PARAMS_FILE, params)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a saved model. Fails if the model is missing or was only partially written."""
    folder = Folder(spark, path)
    if not folder.exists(MODEL_PARAMS_FILE):
        raise ConfigurationError(f"{folder.path} holds no finished toxicity model.")
    params = folder.read_json(MODEL_PARAMS_FILE)
    ratio_model = LikelihoodRatioModel(
        params["per_word"], spark.read.parquet(f"{folder.path}/weights")
    )
    return ToxicityModel(ratio_model, CalibrationCurve(**params["curve"]))
