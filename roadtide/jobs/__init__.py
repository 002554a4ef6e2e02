"""Job entry points. Each takes `(spark, input_dir, **options)` and returns a DataFrame.

Options are passed to `roadtide.plans.study.Study`. The main ones are `output_dir` and `resume`.
"""
