{{directory}}
