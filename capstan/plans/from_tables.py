"""Named jobs over a folder of input tables.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``), reads what it needs and returns the result as a
DataFrame. Jobs that write files put them in a fresh folder under the session's
shared checkpoint folder, or in ``work_dir`` where they take one: run again with the same
folder, such a job goes on where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.operators import captions as cap
from capstan.operators import clustering as km
from capstan.operators import images as img
from capstan.operators import inference as inf
from capstan.operators import prompts as pr
from capstan.operators import renders as rd
from capstan.operators import reports as rep
from capstan.operators import sampling as smp
from capstan.operators import sheets
from capstan.operators import validation as val
from capstan.plans import jobs
from capstan.session import new_work_dir
from capstan.sources.assignments_csv import read_assignments_csv, write_assignments_csv
from capstan.sources.corpus import scan_corpus
from capstan.sources.labels import label_dictionary as _label_dictionary
from capstan.sources.tables import read_table, table_path
from capstan.streaming import jobs as st

# Job defaults: captions sampled for clustering, annotations sampled for training,
# clusters, random starts, seed, preview examples, nearest examples per centroid and
# rows taken by the unshuffled loader.
SAMPLE_SIZE = 50_000
TRAINING_SAMPLE_SIZE = 300_000
CLUSTERS = 50
STARTS = 10
SEED = 42
PREVIEW_EXAMPLES = 3
NEAREST_EXAMPLES = 5
LOADER_TAKE = 1000


# ---------------------------------------------------------------- corpus

def nested_corpus(spark: SparkSession, root: str) -> DataFrame:
    return scan_corpus(spark, table_path(root, "caption_records"), "nested")


def list_corpus(spark: SparkSession, root: str) -> DataFrame:
    return scan_corpus(spark, table_path(root, "caption_lists"), "list")


def corpus_scan_nested(spark: SparkSession, root: str) -> DataFrame:
    """The nested corpus exactly as stored, read with its declared schema."""
    return nested_corpus(spark, root)


def corpus_scan_list(spark: SparkSession, root: str) -> DataFrame:
    """The list corpus exactly as stored, read with its declared schema."""
    return list_corpus(spark, root)


def caption_extract_nested(spark: SparkSession, root: str) -> DataFrame:
    """One caption row per annotation of the nested corpus."""
    return cap.extract_captions(nested_corpus(spark, root), "nested")


def caption_extract_list(spark: SparkSession, root: str) -> DataFrame:
    """One caption row per annotation of the list corpus (first caption only)."""
    return cap.extract_captions(list_corpus(spark, root), "list")


def caption_table(spark: SparkSession, root: str) -> DataFrame:
    """Both corpus layouts as one caption table."""
    return cap.caption_table(nested_corpus(spark, root), list_corpus(spark, root))


def corpus_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, captions, images and null captions per layout."""
    return cap.corpus_count(nested_corpus(spark, root), "nested").unionByName(
        cap.corpus_count(list_corpus(spark, root), "list"))


def captions_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captions per image and each image's share of the corpus."""
    return cap.captions_per_image(caption_extract_nested(spark, root))


def seeded_sample(spark: SparkSession, root: str, n: int = SAMPLE_SIZE,
                  seed: int = SEED) -> DataFrame:
    """A repeatable sample of exactly min(n, captions) captions."""
    return smp.seeded_sample(caption_extract_nested(spark, root), n, seed)


def take_first(spark: SparkSession, root: str, n: int = LOADER_TAKE) -> DataFrame:
    """The first n stored rows of the nested corpus, unshuffled."""
    first = smp.take_first(nested_corpus(spark, root), n)
    return first.select("position", "caption_id", "image_id",
                        F.col("sentences.raw").alias("caption"))


def _reuploads(spark, root):
    return scan_corpus(spark, table_path(root, "caption_reuploads"), "nested")


def duplicate_captions(spark: SparkSession, root: str) -> DataFrame:
    """Caption texts that several captions share, over all corpus tables."""
    extra = cap.extract_captions(_reuploads(spark, root), "nested")
    return cap.duplicate_captions(
        caption_table(spark, root).withColumnRenamed("layout", "source")
        .unionByName(extra.select(F.lit("reuploads").alias("source"), "*")))


def caption_length_profile(spark: SparkSession, root: str, work_dir: str | None = None
                           ) -> DataFrame:
    """Caption lengths per layout; captions too long for training are written to a table."""
    lengths = cap.caption_lengths(caption_table(spark, root))
    work = work_dir or new_work_dir(spark, "caption-lengths")
    jobs.materialize(lengths.filter(F.col("tokens") > cap.TRAINED_TOKENS), f"{work}/long")
    return cap.length_profile(lengths)


def image_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Images whose bytes appear under several image ids, over all corpus tables."""
    tables = {"caption_records": nested_corpus(spark, root),
              "caption_lists": list_corpus(spark, root),
              "caption_reuploads": _reuploads(spark, root)}
    return img.image_reuse(reduce(DataFrame.unionByName, [
        corpus.select(F.lit(name).alias("source"), "image_id", "caption_id", "image.bytes")
        for name, corpus in tables.items()]))


# ---------------------------------------------------------------- assignments

def assignments_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "caption_clusters").select(
        "image_id", "caption", "cluster_id")


def labels_table(spark: SparkSession, root: str) -> DataFrame:
    return _label_dictionary(read_table(spark, root, "cluster_names"))


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The shipped label dictionary, one row per cluster id."""
    return labels_table(spark, root)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per cluster id, by ascending id."""
    return rep.cluster_sizes(assignments_table(spark, root))


def cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cluster ids present, in ascending order."""
    return rep.cluster_ids(assignments_table(spark, root))


def cluster_members(spark: SparkSession, root: str, cluster_id: int = 0) -> DataFrame:
    """All assignment rows of one cluster."""
    return rep.cluster_members(assignments_table(spark, root), cluster_id)


def cluster_preview(spark: SparkSession, root: str, n: int = PREVIEW_EXAMPLES,
                    seed: int = SEED) -> DataFrame:
    """Up to n random rows per cluster with the cluster's size."""
    return rep.cluster_preview(assignments_table(spark, root), n, seed)


def label_attach(spark: SparkSession, root: str) -> DataFrame:
    """Assignment rows with their dictionary label (null when unmapped)."""
    return rep.label_attach(assignments_table(spark, root), labels_table(spark, root))


def labelled_preview(spark: SparkSession, root: str, n: int = PREVIEW_EXAMPLES,
                     seed: int = SEED) -> DataFrame:
    """Up to n random rows per labelled cluster."""
    return rep.labelled_preview(assignments_table(spark, root),
                                labels_table(spark, root), n, seed)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label, largest first."""
    return rep.label_counts(assignments_table(spark, root), labels_table(spark, root))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which cluster ids have rows, labels, or only one of the two."""
    return rep.label_coverage(assignments_table(spark, root), labels_table(spark, root))


def label_new_captions(spark: SparkSession, root: str,
                       model_factory=inf.LetterShareEncoder) -> DataFrame:
    """The nearest earlier cluster, and its label, for every caption of the corpus."""
    captions = caption_table(spark, root).filter(F.col("caption").isNotNull())
    earlier = assignments_table(spark, root).filter(F.col("caption").isNotNull())
    encode = inf.embedding_udf(model_factory, double=True)
    found = km.assign_texts(captions, earlier, encode)
    labels = F.broadcast(labels_table(spark, root))  # one short row per cluster
    return found.join(labels, "cluster_id", "left").select(
        "layout", "caption_id", "cluster_id", "distance", "cluster_label")


# ---------------------------------------------------------------- prompts

def _parts(spark, root):
    return read_table(spark, root, "prompt_parts")


def _settings(spark, root):
    return read_table(spark, root, "sweep_settings")


def prompt_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Subject x setting prompt matrix with the first style."""
    return pr.prompt_matrix(_parts(spark, root))


def prompt_product(spark: SparkSession, root: str) -> DataFrame:
    """Every subject, style and setting combination."""
    return pr.prompt_product(_parts(spark, root))


def prompt_list_requests(spark: SparkSession, root: str) -> DataFrame:
    """The plain prompt list as numbered requests."""
    return pr.prompt_list_requests(_parts(spark, root))


def parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Prompts x step counts x guidance scales."""
    return pr.parameter_sweep(_parts(spark, root), _settings(spark, root))


def checkpoint_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Saved checkpoints x comparison prompts."""
    return pr.checkpoint_sweep(_parts(spark, root), _settings(spark, root))


def prompt_slug(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt part with its file-name slug."""
    return pr.prompt_slugs(_parts(spark, root))


def artifact_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of every file and model folder the generation jobs write."""
    return pr.artifact_names(_parts(spark, root), _settings(spark, root))


def grid_position(spark: SparkSession, root: str) -> DataFrame:
    """Contact-grid cells of the combination and prompt-list outputs."""
    parts = _parts(spark, root)
    return pr.grid_position(pr.prompt_product(parts), "combo", 5).unionByName(
        pr.grid_position(pr.prompt_list_requests(parts), "specific", 2))


def generation_requests(spark: SparkSession, root: str) -> DataFrame:
    """The parameter sweep as a stored request table with ids, slugs and grid cells."""
    requests = pr.generation_requests(_parts(spark, root), _settings(spark, root))
    return jobs.write_requests(requests, new_work_dir(spark, "requests") + "/requests")


# ---------------------------------------------------------------- renders

def _listing(spark, root):
    return read_table(spark, root, "render_outputs")


def render_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every generated file."""
    return rd.render_latest(_listing(spark, root))


def render_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Current generated files with run, kind and settings parsed from the path."""
    return rd.render_manifest(rd.render_latest(_listing(spark, root).drop("content")))


def render_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, rewrites, empty outputs and write span per run."""
    return rd.render_run_summary(_listing(spark, root))


def result_grid(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint comparison grid: run and slug by checkpoint."""
    return rd.result_grid(render_latest(spark, root))


def sweep_result_grid(spark: SparkSession, root: str) -> DataFrame:
    """Parameter sweep grid: run, slug and steps by guidance."""
    return rd.sweep_result_grid(render_latest(spark, root))


def render_results(spark: SparkSession, root: str) -> DataFrame:
    """Every generated file with the prompt and settings that made it."""
    parts = _parts(spark, root)
    slugs = pr.prompt_slugs(parts).filter(
        F.col("axis").isin("prompt", "checkpoint_prompt") & F.col("value").isNotNull())
    matrix = jobs.matrix_requests(pr.prompt_matrix(parts, keep_style=True))
    combos = jobs.combo_requests(pr.prompt_product(parts))
    prompts = (
        slugs.select(F.explode(F.array(F.lit("sweep"), F.lit("checkpoints"))).alias("kind"),
                     F.col("slug").alias("name"), F.col("value").alias("prompt"))
        .unionByName(matrix.select(F.lit("matrix").alias("kind"),
                                   F.col("file_name").alias("name"), "prompt"))
        .unionByName(combos.select(F.lit("combos").alias("kind"),
                                   F.col("file_name").alias("name"), "prompt")))
    latest = render_latest(spark, root)
    manifest = latest.select("path", "content", *[
        expr.alias(name) for name, expr in rd.parse_path().items()])
    return rd.render_results(manifest, prompts)


def _later_runs(spark, root):
    return read_table(spark, root, "run_images")


def contact_sheets(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Save the comparison sheets of every run; each with its size and pixels."""
    latest = rd.render_latest(_later_runs(spark, root))
    saved = jobs.materialize(sheets.contact_sheets(sheets.file_cells(latest)),
                             (work_dir or new_work_dir(spark, "contact-sheets")) + "/sheets")
    return saved.select("run", "kind", "slug", F.size("row_values").alias("grid_rows"),
                        F.size("col_values").alias("grid_cols"), "missing", "width", "height",
                        sheets.rgb_bytes("image").alias("pixels"))


def render_faults(spark: SparkSession, root: str) -> DataFrame:
    """Generated files that must be rendered again, with their last good version."""
    return sheets.render_faults(_later_runs(spark, root))


def latest_sweep_run(latest: DataFrame) -> str | None:
    """The run folder whose sweep files were written last, else the last run."""
    runs = latest.select(rd.parse_path()["run"].alias("run"),
                         rd.parse_path()["kind"].alias("kind"), "modification_time")
    row = (runs.groupBy("run")
           .agg(F.max(F.when(F.col("kind") == "sweep", F.col("modification_time")))
                .alias("sweep_written"), F.max("modification_time").alias("written"))
           .orderBy(F.col("sweep_written").desc_nulls_last(), F.col("written").desc(),
                    F.col("run").desc())
           .first())
    return None if row is None else row["run"]


def pending_sweep_requests(spark: SparkSession, root: str, run: str | None = None
                           ) -> DataFrame:
    """Requests of a stopped sweep run whose file is missing or empty.

    Without ``run``, the run whose sweep files were written last is checked.
    """
    latest = rd.render_latest(_listing(spark, root).drop("content"))
    run = run or latest_sweep_run(latest) or "runs/run_000001"
    requests = pr.generation_requests(_parts(spark, root), _settings(spark, root))
    return rd.pending_requests(requests, latest, run)


# ---------------------------------------------------------------- vectors

def _vectors(spark, root):
    return read_table(spark, root, "caption_vectors")


def vector_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, ids, missing vectors and lengths of the vector table."""
    return km.vector_shape(_vectors(spark, root))


def _fixed_assignment(spark, root, k=CLUSTERS):
    usable = km.usable_vectors(_vectors(spark, root))
    centroids = km.lowest_id_centroids(usable, k)
    if not centroids:
        raise km.EmptyInput("no usable vectors")
    return usable, centroids, km.assign(usable, centroids)


def kmeans_assign(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Nearest of the k lowest-id vectors for every usable vector."""
    _, _, assigned = _fixed_assignment(spark, root, k)
    return assigned.select("caption_id", "cluster_id", "distance")


def kmeans_update_step(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """One k-means update under the fixed-centroid assignment."""
    _, _, assigned = _fixed_assignment(spark, root, k)
    return km.cluster_means(assigned)


def assignment_cost(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Total within-cluster squared distance of the fixed-centroid assignment."""
    _, _, assigned = _fixed_assignment(spark, root, k)
    return km.assignment_cost(assigned)


def cluster_sizes_fixed_centroids(spark: SparkSession, root: str,
                                  k: int = CLUSTERS) -> DataFrame:
    """Vectors per fixed centroid, empty centroids included."""
    _, centroids, assigned = _fixed_assignment(spark, root, k)
    return km.sizes_with_empty(assigned, spark, len(centroids))


def assignments_assemble(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Caption rows matched to their fixed-centroid cluster by caption_id."""
    _, _, assigned = _fixed_assignment(spark, root, k)
    captions = caption_extract_nested(spark, root)
    return captions.join(assigned.select("caption_id", "cluster_id"), "caption_id").select(
        "caption_id", "image_id", "caption", "cluster_id")


def cluster_label_suggestions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most frequent content words of each fixed-centroid cluster."""
    _, _, assigned = _fixed_assignment(spark, root)
    tokens = nested_corpus(spark, root).select("caption_id", "sentences.tokens").distinct()
    return rep.label_suggestions(assigned.join(tokens, "caption_id"), n)


def cluster_count_comparison(spark: SparkSession, root: str, counts=(10, 20, 50, 100),
                             starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """k-means fits over several cluster counts, to choose how many the corpus needs."""
    usable = km.usable_vectors(_vectors(spark, root))
    return km.compare_counts(usable, list(counts), starts, seed)


def cluster_examples_by_distance(spark: SparkSession, root: str, k: int = CLUSTERS,
                                 n: int = NEAREST_EXAMPLES) -> DataFrame:
    """The n captions nearest to each fixed centroid."""
    _, _, assigned = _fixed_assignment(spark, root, k)
    captions = caption_extract_nested(spark, root)
    rows = captions.join(assigned.select("caption_id", "cluster_id", "distance"),
                         "caption_id")
    return km.nearest_examples(rows, n).select(
        "cluster_id", "rank", "caption_id", "image_id", "caption", "distance")


def vector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Corpus captions with usable, null, wrong-length or no vectors, and orphans."""
    vectors = _vectors(spark, root)
    length = km.common_length(vectors)
    per_id = (vectors.select("caption_id", km.vector_length("embedding").alias("n"))
              .groupBy("caption_id").agg(F.first("n").alias("n")))
    corpus_ids = nested_corpus(spark, root).select("caption_id").distinct()
    joined = (corpus_ids.withColumn("_corpus", F.lit(True))
              .join(per_id.withColumn("_vector", F.lit(True)), "caption_id", "full"))
    status = (F.when(F.col("_corpus").isNull(), "no_caption")
              .when(F.col("_vector").isNull(), "no_vector")
              .when(F.col("n").isNull(), "null_vector")
              .when(F.col("n") != F.lit(length), "wrong_length")
              .otherwise("usable"))
    return (joined.groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("captions")))


def kmeans_fit(spark: SparkSession, root: str, k: int = CLUSTERS, starts: int = STARTS,
               seed: int = SEED) -> DataFrame:
    """Best-of-starts k-means centroids of the usable vectors."""
    usable = km.usable_vectors(_vectors(spark, root))
    fit = km.kmeans_fit(usable, k, starts, seed)
    return km.fitted_clusters(usable, fit).select("cluster_id", "members", "centroid",
                                                  "cost")


def cluster_vectors_sample(spark: SparkSession, root: str, n: int = SAMPLE_SIZE,
                           k: int = CLUSTERS, starts: int = STARTS,
                           seed: int = SEED) -> DataFrame:
    """k-means over a seeded sample of delivered vectors; each sampled caption's cluster."""
    usable = km.usable_vectors(_vectors(spark, root))
    sample = smp.seeded_sample(usable, n, seed)
    fit = km.kmeans_fit(sample, k, starts, seed)
    return km.assign(sample, fit.centroids).select("caption_id", "cluster_id", "distance")


# ---------------------------------------------------------------- validation, images

def record_validate(spark: SparkSession, root: str) -> DataFrame:
    """The first fault (or null) of every annotation in both layouts."""
    return val.record_validate(nested_corpus(spark, root), "nested").unionByName(
        val.record_validate(list_corpus(spark, root), "list"))


def record_quarantine(spark: SparkSession, root: str, abort: bool = False) -> DataFrame:
    """Write valid and quarantined annotations per layout; rows per outcome."""
    nested, lists = nested_corpus(spark, root), list_corpus(spark, root)
    if abort:  # both layouts are checked before either is written
        val.raise_on_fault(val.record_validate(nested, "nested"), "nested")
        val.raise_on_fault(val.record_validate(lists, "list"), "list")
    work = new_work_dir(spark, "quarantine")
    return jobs.record_quarantine(nested, "nested", work).unionByName(
        jobs.record_quarantine(lists, "list", work))


def training_rows(spark: SparkSession, root: str, n: int = TRAINING_SAMPLE_SIZE,
                  seed: int = SEED, work_dir: str | None = None) -> DataFrame:
    """The valid annotations among a seeded sample of n."""
    work = work_dir or new_work_dir(spark, "training-rows")
    rows = jobs.training_rows(nested_corpus(spark, root), f"{work}/quarantine", "nested", n,
                              seed)
    return jobs.materialize(rows, f"{work}/rows")


def epoch_batches(spark: SparkSession, root: str, epochs: int = 3, batch_size: int = 8,
                  seed: int = SEED) -> DataFrame:
    """Shuffled batches of 8 per epoch over the training rows, with flips."""
    return smp.epoch_batches(training_rows(spark, root, seed=seed), epochs, batch_size, seed)


def _dimensions(corpus, layout):
    return img.image_dimensions(corpus).select(F.lit(layout).alias("layout"), "*")


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Byte length, decodability, size and channels of every stored image."""
    return _dimensions(nested_corpus(spark, root), "nested").unionByName(
        _dimensions(list_corpus(spark, root), "list"))


def crop_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Scaled size and centre-crop offsets of every decodable image."""
    return img.crop_geometry(image_dimensions(spark, root)).select(
        "layout", "image_id", "width", "height", "scaled_width", "scaled_height",
        "crop_left", "crop_top")


def tensor_scale(spark: SparkSession, root: str) -> DataFrame:
    """Decoded RGB pixels of every decodable image, scaled to [-1, 1]."""
    return img.tensor_scale(nested_corpus(spark, root))


def image_preprocess(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """3 x 256 x 256 training tensors of the images used by the training rows."""
    return img.image_preprocess(nested_corpus(spark, root),
                                rows=training_rows(spark, root, seed=seed))


def token_pad(spark: SparkSession, root: str) -> DataFrame:
    """Stored token ids cut or padded to 77 with markers and an attention mask."""
    ids = (nested_corpus(spark, root)
           .select("caption_id", F.col("sentences.token_ids").alias("content_ids"))
           .distinct()
           .filter(F.col("content_ids").isNotNull()))
    return inf.token_pad(ids).select("caption_id", "content_tokens", "input_ids",
                                     "attention_mask")


def tokenize_captions(spark: SparkSession, root: str) -> DataFrame:
    """Captions tokenised by the default word tokenizer, padded to 77."""
    return inf.tokenize_captions(caption_extract_nested(spark, root))


def embed_captions(spark: SparkSession, root: str) -> DataFrame:
    """One vector per non-null caption from the default sentence encoder."""
    return inf.embed_captions(caption_extract_nested(spark, root))


# ---------------------------------------------------------------- jobs

def cluster_captions(spark: SparkSession, root: str, layout: str = "nested",
                     n: int = SAMPLE_SIZE, k: int = CLUSTERS, starts: int = STARTS,
                     seed: int = SEED, work_dir: str | None = None) -> DataFrame:
    """Sample, embed and cluster captions; write the assignments CSV and sizes."""
    corpus = nested_corpus(spark, root) if layout == "nested" else list_corpus(spark, root)
    run = jobs.cluster_captions(jobs.eligible_captions(corpus, layout),
                                work_dir or new_work_dir(spark, "cluster-captions"),
                                n=n, k=k, starts=starts, seed=seed)
    return run.assignments


def assignments_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the assignments table as the exchange CSV and read it back."""
    path = new_work_dir(spark, "assignments-csv") + "/assignments"
    write_assignments_csv(assignments_table(spark, root), path)
    return read_assignments_csv(spark, path)


def _corpus(spark, root, layout):
    return nested_corpus(spark, root) if layout == "nested" else list_corpus(spark, root)


def training_examples(spark: SparkSession, root: str, epochs: int = 1, seed: int = SEED,
                      work_dir: str | None = None) -> DataFrame:
    """Write training examples, image tensors and batches of both corpus layouts; return the
    batch plans joined to the tokenised examples (tensors are stored per image)."""
    work = work_dir or new_work_dir(spark, "training")
    plans = []
    for layout in ("nested", "list"):
        tables = jobs.training_examples(_corpus(spark, root, layout), f"{work}/{layout}",
                                        layout=layout, epochs=epochs, seed=seed)
        plans.append(tables.batches.join(tables.examples, "caption_id").select(
            F.lit(layout).alias("layout"), "epoch", "batch_id", "pos", "caption_id",
            "image_id", "flip", "content_tokens", "input_ids", "attention_mask"))
    return plans[0].unionByName(plans[1])


def training_batches(spark: SparkSession, root: str, epochs: int = 2, seed: int = SEED,
                     tokenizer_factory=inf.ByteTokenizer, work_dir: str | None = None
                     ) -> DataFrame:
    """What a trainer reads from each batch of both corpus layouts, its pixels given by the
    mean of their left and right half."""
    work = work_dir or new_work_dir(spark, "training-batches")
    parts = []
    for layout in ("nested", "list"):
        tables = jobs.training_examples(_corpus(spark, root, layout), f"{work}/{layout}",
                                        layout=layout, epochs=epochs, seed=seed,
                                        tokenizer_factory=tokenizer_factory)
        means = img.half_means("pixels")
        parts.append(jobs.training_batches(tables).withColumn("_m", means).select(
            F.lit(layout).alias("layout"), "epoch", "caption_id", "image_id", "batch_id", "pos",
            "flip", "input_ids", "attention_mask", "_m.left_mean", "_m.right_mean"))
    return parts[0].unionByName(parts[1])


def training_feature_cache(spark: SparkSession, root: str, seed: int = SEED,
                           work_dir: str | None = None) -> DataFrame:
    """Frozen-encoder features for every training example, stored once."""
    work = work_dir or new_work_dir(spark, "features")
    tables = jobs.training_examples(nested_corpus(spark, root), work, seed=seed)
    return jobs.training_feature_cache(tables, work)


def generate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Render the checkpoint comparison requests, one model load per checkpoint and
    task, and store one image per request under its file name."""
    requests = jobs.checkpoint_requests(checkpoint_sweep(spark, root))
    return jobs.render(requests, new_work_dir(spark, "generate"))


def prompt_matrix_render(spark: SparkSession, root: str) -> DataFrame:
    """Render the prompt matrix under its matrix file names."""
    requests = jobs.matrix_requests(pr.prompt_matrix(_parts(spark, root), keep_style=True))
    return jobs.render(requests, new_work_dir(spark, "matrix-render"))


def prompt_product_render(spark: SparkSession, root: str) -> DataFrame:
    """Render every combination as all_combo files, five per grid row."""
    requests = jobs.combo_requests(prompt_product(spark, root))
    out = jobs.render(requests, new_work_dir(spark, "combo-render"))
    return out.join(requests.select("request_id", "grid_row", "grid_col"), "request_id")


def prompt_list_render(spark: SparkSession, root: str) -> DataFrame:
    """Render the prompt list as specific files, two per grid row."""
    requests = jobs.list_requests(prompt_list_requests(spark, root))
    out = jobs.render(requests, new_work_dir(spark, "list-render"))
    return out.join(requests.select("request_id", "grid_row", "grid_col"), "request_id")


def checkpoint_evolution_render(spark: SparkSession, root: str) -> DataFrame:
    """Render the comparison prompts with every saved checkpoint."""
    requests = jobs.checkpoint_requests(checkpoint_sweep(spark, root))
    return jobs.render(requests, new_work_dir(spark, "checkpoint-render"))


def parameter_sweep_render(spark: SparkSession, root: str, work_dir: str | None = None
                           ) -> DataFrame:
    """Render the parameter sweep and save a steps-by-guidance grid per prompt slug; a
    stopped run goes on in the same work folder."""
    work = work_dir or new_work_dir(spark, "sweep-render")
    results = jobs.sweep_render(generation_requests(spark, root), f"{work}/results")
    jobs.sweep_sheets(results, f"{work}/sheets")
    return results


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, purpose, work_dir=None):
    work = work_dir or new_work_dir(spark, purpose)
    return work, f"{work}/out", f"{work}/checkpoint"


def stream_captions(spark: SparkSession, root: str, limit: int | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Captions extracted from the nested corpus read as a stream."""
    _, out, chk = _stream_dirs(spark, "stream-captions", work_dir)
    return st.stream_captions(spark, root, out, chk, file_glob="caption_records.parquet",
                              limit=limit).select("caption_id", "image_id", "caption")


def stream_embed(spark: SparkSession, root: str,
                 work_dir: str | None = None) -> DataFrame:
    """Vectors for captions arriving from the nested corpus stream."""
    _, out, chk = _stream_dirs(spark, "stream-embed", work_dir)
    return st.stream_embed(spark, root, out, chk, file_glob="caption_records.parquet") \
        .select("caption_id", "embedding")


def stream_validate_quarantine(spark: SparkSession, root: str,
                               work_dir: str | None = None) -> DataFrame:
    """Validation of both corpus layouts read as streams."""
    work = work_dir or new_work_dir(spark, "stream-validate")
    nested = st.stream_validate_quarantine(
        spark, root, f"{work}/nested", f"{work}/nested-checkpoint", layout="nested",
        file_glob="caption_records.parquet")
    listed = st.stream_validate_quarantine(
        spark, root, f"{work}/list", f"{work}/list-checkpoint", layout="list",
        file_glob="caption_lists.parquet")
    return nested.unionByName(listed)


def stream_assign_clusters(spark: SparkSession, root: str, k: int = CLUSTERS,
                           work_dir: str | None = None) -> DataFrame:
    """Running sizes of fixed centroids as vectors arrive."""
    usable = km.usable_vectors(_vectors(spark, root))
    centroids = km.lowest_id_centroids(usable, k)
    if not centroids:
        raise km.EmptyInput("no usable vectors")
    _, out, chk = _stream_dirs(spark, "stream-assign", work_dir)
    return st.stream_assign_clusters(spark, root, out, chk, centroids,
                                     file_glob="caption_vectors.parquet")


def stream_cluster_sizes(spark: SparkSession, root: str,
                         work_dir: str | None = None) -> DataFrame:
    """Running rows per cluster as assignment rows arrive."""
    _, out, chk = _stream_dirs(spark, "stream-sizes", work_dir)
    return st.stream_cluster_sizes(spark, root, out, chk,
                                   file_glob="caption_clusters.parquet")


def stream_render_index(spark: SparkSession, root: str,
                        work_dir: str | None = None) -> DataFrame:
    """The current version of every generated file, maintained from a stream."""
    _, out, chk = _stream_dirs(spark, "stream-renders", work_dir)
    return st.stream_render_index(spark, root, out, chk, file_glob="render_outputs.parquet")


def cluster_captions_streaming(spark: SparkSession, root: str, layout: str = "nested",
                               n: int = SAMPLE_SIZE, k: int = CLUSTERS,
                               starts: int = STARTS, seed: int = SEED,
                               work_dir: str | None = None) -> DataFrame:
    """First n arriving captions, embedded as they arrive, then clustered once."""
    glob = "caption_records.parquet" if layout == "nested" else "caption_lists.parquet"
    work = work_dir or new_work_dir(spark, "stream-cluster")
    run = st.cluster_captions_streaming(spark, root, work,
                                        layout=layout, file_glob=glob, n=n, k=k,
                                        starts=starts, seed=seed)
    return run.assignments
