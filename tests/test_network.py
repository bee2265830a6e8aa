import numpy as np

from lookalike.operators import network


def test_slope_is_that_of_the_log_loss():
    random = np.random.default_rng(0)
    sizes = (3, 4, 2, 1)
    model = network.Network(("a", "b", "c"), sizes, np.zeros(3), np.ones(3), random.normal(size=sum(n * m + m for n, m in zip(sizes, sizes[1:]))))
    x, y = random.normal(size=(20, 3)), random.integers(0, 2, 20).astype(float)

    def loss(weights):
        p = network.replace(model, weights=weights).outputs(x)[-1][:, 0]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    steps = np.eye(len(model.weights)) * 1e-6
    assert np.allclose(model.slope(x, y), [(loss(model.weights + s) - loss(model.weights - s)) / 2e-6 for s in steps], atol=1e-6)


def test_several_tasks_learn_one_network(spark, tmp_run):
    random = np.random.default_rng(1)
    x = random.normal(size=(6000, 2)) * [1, 50]
    y = (x[:, 0] * x[:, 1] > 0).astype(int)  # no straight line tells the labels apart
    rows = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    model = network.train(rows, network.new_network(rows, ["a", "b"]), "y", epochs=15, rate=0.005, task_rows=1500)
    right = network.score(rows, model).where("(probability >= 0.5) = (y = 1)").count()
    assert right > 0.93 * len(y)
    network.save(spark, model, f"{tmp_run}/network")
    assert np.array_equal(network.load(spark, f"{tmp_run}/network").weights, model.weights)
